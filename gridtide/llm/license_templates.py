"""Names and standard notices used to detect common licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A reference text that identifies a license.

    Attributes:
        name: The template name, which must be unique within a scan.
        label: The license identifier. Several templates may share a label.
        text: The text to match, ignoring case, punctuation and whitespace.
        tolerance: The maximum number of word substitutions, insertions and deletions, as a fraction
            of the template's word count.
    """

    name: str
    label: str
    text: str
    tolerance: float = 0.0


# The four most common license names, which are counted separately.
BASE_PHRASES = (
    LicenseTemplate("gpl-name", "gpl", "GNU General Public License"),
    LicenseTemplate("apache-name", "apache", "Apache License"),
    LicenseTemplate("cc-by-name", "cc-by", "CC BY"),
    LicenseTemplate("mit-name", "mit", "MIT License"),
)

# Common spellings of the restrictions that a Creative Commons license can add to attribution.
_NON_COMMERCIAL_SPELLINGS = ("NonCommercial", "Non-Commercial")
_ND = ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works")
_SA = ("ShareAlike", "Share Alike")
_CREATIVE_COMMONS_VARIANTS = {
    "cc-by-nc": _NON_COMMERCIAL_SPELLINGS,
    "cc-by-nd": _ND,
    "cc-by-sa": _SA,
    "cc-by-nc-nd": [
        f"{first} {second}" for first in _NON_COMMERCIAL_SPELLINGS for second in _ND
    ],
    "cc-by-nc-sa": [
        f"{first} {second}" for first in _NON_COMMERCIAL_SPELLINGS for second in _SA
    ],
}

# Shared text of the GPL, LGPL and AGPL notices, which differ by one word.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {} General Public License as published by the Free Software Foundation, either
    version 3 of the License, or (at your option) any later version."""

# Additional license names, and the notices that licenses ask users to include in their files.
ADDITIONAL_TEMPLATES = (
    LicenseTemplate("lgpl-name", "lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl-name", "agpl", "GNU Affero General Public License"),
    LicenseTemplate("gfdl-name", "gfdl", "GNU Free Documentation License"),
    LicenseTemplate("mpl-name", "mpl", "Mozilla Public License"),
    LicenseTemplate("cc-by-long-name", "cc-by", "Creative Commons Attribution"),
    *(
        LicenseTemplate(f"{label} as {wording}", label, wording)
        for label, terms in _CREATIVE_COMMONS_VARIANTS.items()
        for wording in (
            label,
            *(f"Creative Commons Attribution {term}" for term in terms),
        )
    ),
    LicenseTemplate("reservation", "all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "mit-notice",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
        tolerance=0.2,
    ),
    LicenseTemplate(
        "apache-notice",
        "apache",
        """Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.""",
        tolerance=0.2,
    ),
    LicenseTemplate("gpl-notice", "gpl", _GNU_NOTICE.format(""), tolerance=0.2),
    LicenseTemplate("lgpl-notice", "lgpl", _GNU_NOTICE.format("Lesser"), tolerance=0.2),
    LicenseTemplate("agpl-notice", "agpl", _GNU_NOTICE.format("Affero"), tolerance=0.2),
    LicenseTemplate(
        "bsd-notice",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
        tolerance=0.2,
    ),
    LicenseTemplate(
        "isc-notice",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        tolerance=0.2,
    ),
    LicenseTemplate(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        tolerance=0.2,
    ),
)
