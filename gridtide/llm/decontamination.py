"""Finding benchmark passages in training documents, even where some of their words were replaced.

Spaced seeds hash a few words at fixed distances and ignore those between, so a seed can step over a
replaced word. Benchmark and documents are joined on these hashes, and the words around each hit are
compared. Texts are read once and never shuffled. Only built-in functions are used.

No seed is dropped for being frequent. Instead, equal surroundings are compared once, whichever side
repeats them. Where many items have a seed, as in a shared prompt, a hit is compared once with the
words that most of them agree on, and with a single item only if it has a word of that item's own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gridtide.llm.rows import (
    ROW_KEY,
    null_safe_join,
    keyed_texts,
    anti_join_docs,
    materialize,
    text_or_empty,
)
from gridtide.llm.seeds import having_seed, seed_hashes
from gridtide.operators.joins import shuffled, sized, spread
from gridtide.operators.unions import union_all

# The blocks of scripts that put no spaces between words: Thai and Lao, Burmese, Khmer, the Japanese
# syllabaries, and Chinese characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
_UNICODE_WORD_PATTERN = (
    r"[a-z[\p{L}\p{M}\p{N}&&[^" + _UNSPACED_SCRIPT_RANGES + r"]]]+|[\p{L}\p{N}]\p{M}*"
)
# The same words, but ASCII words and separators are spared the slow tests of Unicode classes.
_WORD_PATTERN = (
    r"[a-z0-9]++(?!\P{ASCII})|(?![\s\p{Punct}])(?:" + _UNICODE_WORD_PATTERN + ")"
)


@dataclass(frozen=True)
class OverlapRule:
    """What counts as an overlap, and the seed masks that find it.

    Attributes:
        window: Laid side by side, this many consecutive words of a document and an item...
        substitutions: ...differ in at most this many places. A place beyond either text differs. A
            shorter item is its own window, and may differ in the same share, rounded down.
        telling_words: An item with fewer words is *short*. It is searched like any other, but may
            well be an everyday phrase, so its matches are reported apart.
        mask_sets: From the most to the least selective. An item gets the first set of which a mask
            fits around the substitutions wherever they fall, so no overlap is missed.
        word_pattern: What a word is, in lower-cased text. In unspaced scripts, each letter is one.
    """

    window: int = 15
    substitutions: int = 3
    telling_words: int = 5
    mask_sets: tuple[tuple[str, ...], ...] = (
        ("11101011", "110100111", "1100010111"),
        ("11111", "110111", "11001011"),
        ("1111", "10111", "11011", "11101"),
        ("111",),
        ("11",),
        ("1",),
    )
    word_pattern: str = _WORD_PATTERN

    def __post_init__(self) -> None:
        masks = [mask for masks in self.mask_sets for mask in masks]
        if any(mask.strip("01") or mask[0] + mask[-1] != "11" for mask in masks):
            raise ValueError("A mask is made of 0 and 1, and begins and ends with 1")
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "A window has at most 32 words, and more than its substitutions"
            )
        for length in range(1, self.window + 1):
            self.masks_for(length)

    def masks_for(self, length: int) -> tuple[str, ...]:
        """The masks for a window of so many words."""
        placements = [
            *combinations(range(length), length * self.substitutions // self.window)
        ]
        for masks in self.mask_sets:
            if all(
                any(
                    _mask_tolerates_substitutions(mask, length, placed)
                    for mask in masks
                )
                for placed in placements
            ):
                return masks
        raise ValueError(f"All sets of masks can miss a window of {length} words")

    def words(self) -> Column:
        """The words of the `text` column."""
        return regexp_extract_all(lower("text"), lit(self.word_pattern), 0)


def _mask_tolerates_substitutions(
    mask: str, length: int, replaced: tuple[int, ...]
) -> bool:
    placed = (
        ("0" * shift + mask).ljust(length, "0")
        for shift in range(length - len(mask) + 1)
    )
    return any(all(marks[place] == "0" for place in replaced) for marks in placed)


DEFAULT_RULE = OverlapRule()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """One row per document, benchmark item and alignment at which they overlap.

    `benchmark` has `item_id` and `text`. The result has `doc_id`, `text_hash`, `item_id`, whether
    that `is_short`, the overlap's first word from 0 in each (`doc_start`, `item_start`), its
    `n_words`, and the most words that agree in any one of its windows (`best_window`).

    Every item with a word is searched. Null and empty texts overlap with nothing, and long ones are
    searched whole. Repeated rows of either table count once, a null id is an id like any other, and
    other columns are ignored. An empty table gives no rows.
    """
    hits, verdicts, places = _search_overlaps(docs, benchmark, rule)
    item_position = col("item_position")
    first = F.min(item_position + col("first"))
    last = F.max(item_position + col("last"))
    return (
        spread(hits, *ROW_KEY, "position")
        .join(
            sized(materialize(verdicts.drop("is_short").join(places, "pattern"))),
            "context",
        )
        .withColumn("diagonal", col("position") - item_position)
        .groupBy(*ROW_KEY, "item_id", "item", "is_short", "diagonal")
        .agg(
            (col("diagonal") + first).alias("doc_start"),
            first.alias("item_start"),
            (last - first + 1).alias("n_words"),
            F.max("best_window").alias("best_window"),
        )
        .drop("item", "diagonal")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Per row: `doc_id`, and whether it is `contaminated` by an item that isn't short.

    `item_id` is the least of the items that agree best, else null, and `longest_overlap` the
    longest run of words in such overlaps. `has_short_item` reports the others. Repeated rows give a
    row each; other odd input is treated as in `find_overlaps`, whose pairs are never listed here.
    """
    hits, verdicts, places = _search_overlaps(docs, benchmark, rule)
    least_items = places.groupBy("pattern").agg(F.min("item_id").alias("item_id"))
    match = struct((-col("best_window")).alias("lack"), "item_id")
    contexts = materialize(
        verdicts.join(least_items, "pattern")
        .groupBy("context", "is_short", "first", "last")
        .agg(F.min(match).alias("match"))
    )
    overlaps = (
        hits.join(sized(contexts), "context")
        .withColumns({end: col("position") + col(end) for end in ("first", "last")})
        .groupBy(*ROW_KEY, "is_short", "first")
        .agg(F.max("last").alias("last"), F.min("match").alias("match"))
    )
    onward = Window.partitionBy(*ROW_KEY, "is_short").orderBy("first")
    reached = F.max("last").over(onward.rowsBetween(Window.unboundedPreceding, -1))
    opening = when(coalesce(col("first") > reached + 1, lit(True)), col("first"))
    is_telling = ~col("is_short")
    found = materialize(
        overlaps.withColumn("opening", opening)
        .withColumn("run", col("last") - F.max("opening").over(onward) + 1)
        .groupBy(*ROW_KEY)
        .agg(
            bool_or(is_telling).alias("contaminated"),
            F.min(when(is_telling, col("match")))["item_id"].alias("item_id"),
            F.max(when(is_telling, col("run"))).cast("long").alias("longest_overlap"),
            bool_or("is_short").alias("has_short_item"),
        )
    )
    return (
        null_safe_join(keyed_texts(docs).drop("text"), sized(found), ROW_KEY, "left")
        .drop("text_hash")
        .fillna({"contaminated": False, "longest_overlap": 0, "has_short_item": False})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """The rows that `flag_contaminated` finds clean, with all their columns, of whatever name."""
    hits, verdicts, _ = _search_overlaps(docs, benchmark, rule)
    telling = sized(
        materialize(verdicts.filter(~col("is_short")).select("context").distinct())
    )
    return anti_join_docs(
        docs, materialize(hits.join(telling, "context").select(*ROW_KEY).distinct())
    )


def _search_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, ...]:
    """The documents' hits, the verdicts, and the items' places.

    A hit has a `context` and a place has `pattern`s, which are hashes of a seed with the words
    around it. A verdict says from where to where a context overlaps with a pattern.
    """
    items = materialize(
        benchmark.select("item_id", text_or_empty().alias("text"))
        .distinct()
        .select(
            "item_id",
            xxhash64("item_id", "text").alias("item"),
            rule.words().alias("words"),
        )
        .withColumn("is_short", size("words") < rule.telling_words)
        .withColumn("window", least(size("words"), lit(rule.window)))
        .filter(col("window") > 0)
    )
    windows = [row.window for row in items.select("window").distinct().collect()] or [
        rule.window
    ]
    mask_sets = {window: rule.masks_for(window) for window in windows}
    masks = sorted({mask for own in mask_sets.values() for mask in own})
    around = range(min(map(len, masks)) - rule.window, rule.window)
    surroundings = _context_words(around)

    def item_seeds(own: tuple[str, ...]) -> DataFrame:
        suited = col("window").isin(
            [window for window in windows if mask_sets[window] == own]
        )
        return seed_hashes(items.filter(suited), col("words"), own, *items.columns)

    index = union_all(map(item_seeds, set(mask_sets.values()))).withColumn(
        "words", surroundings
    )
    places = materialize(
        _add_patterns(materialize(index.withColumnRenamed("position", "item_position")))
    )
    texts = keyed_texts(docs).withColumn("words", rule.words())
    probes = seed_hashes(texts, col("words"), masks, *ROW_KEY, "words")
    hits = materialize(
        having_seed(probes, places.filter(col("key") == col("seed")))
        .select(*ROW_KEY, "position", "seed", surroundings.alias("doc_words"))
        .withColumn("context", _hash_words("doc_words", "seed"))
    )
    verdicts = materialize(
        _verify(_find_candidate_pairs(hits, places, len(around)), around, rule)
    )
    listed = places.select(
        "pattern", "item_id", "item", "item_position", "is_short"
    ).distinct()
    return hits.select(*ROW_KEY, "position", "context"), verdicts, listed


def _context_words(around: range) -> Column:
    """The `words` at these steps from `position`, null beyond either end of the text.

    This is compiled into the loop over every word of the corpus. A lookup per step would slow that
    loop down even where nothing hits, so the words are sliced out at once.
    """
    start = col("position") + around.start
    no_word = lit(None).cast("string")
    padded = concat(
        array_repeat(no_word, greatest(-start, lit(0))),
        F.slice("words", greatest(start, lit(0)) + 1, len(around)),
        array_repeat(no_word, len(around)),
    )
    return F.slice(padded, 1, len(around))


def _add_patterns(index: DataFrame) -> DataFrame:
    """Give each place of a seed its `pattern`s of `words`, and each `key` that leads to one.

    The seed itself leads to those of the words that most of its places have. Each other word leads
    to all of them.
    """
    words = index.select("seed", posexplode("words").alias("step", "word"))
    counts = words.groupBy("seed", "step", "word").count()
    majorities = (
        counts.groupBy("seed", "step")
        .agg(
            when(2 * F.max("count") > F.sum("count"), max_by("word", "count")).alias(
                "word"
            )
        )
        .groupBy("seed")
        .agg(sort_array(collect_list(struct("step", "word")))["word"].alias("usual"))
    )
    whole = col("words")
    shared = zip_with(whole, "usual", lambda word, usual: when(word == usual, word))
    own = zip_with(
        whole, "usual", lambda word, usual: when(~word.eqNullSafe(usual), word)
    )
    return (
        index.join(shuffled(materialize(majorities)), "seed")
        .withColumn("key", explode(_build_join_keys(own)))
        .withColumn("words", when(col("key") == col("seed"), shared).otherwise(whole))
        .withColumn("pattern", _hash_words("words", "seed", "window", "is_short"))
        .drop("usual")
    )


def _find_candidate_pairs(hits: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """The distinct contexts, each beside the distinct patterns that one of its keys leads to."""
    patterns = materialize(
        places.select("key", "pattern", "words", "window", "is_short").distinct()
    )
    return (
        spread(hits.select("context", "seed", "doc_words").distinct(), "context")
        .withColumn("key", explode(_build_join_keys(col("doc_words"))))
        .transform(having_seed, patterns, "key")
        .join(sized(patterns, width * patterns.count()), "key")
    )


def _build_join_keys(words: Column) -> Column:
    """The seed, and for each of some words around it a hash of the seed, the word and its step."""
    keys = transform(
        words, lambda word, step: when(word.isNotNull(), xxhash64("seed", step, word))
    )
    return array_append(array_compact(keys), col("seed"))


def _hash_words(words: str, *others: str) -> Column:
    return xxhash64(array_join(words, " ", ""), *others)


def _verify(pairs: DataFrame, around: range, rule: OverlapRule) -> DataFrame:
    """Keep the pairs with enough agreeing words in a window; add the `first` and `last` one."""
    agreement = sum(
        when(get("doc_words", bit) == get("words", bit), 1 << bit)
        .otherwise(0)
        .cast("long")
        for bit in range(len(around))
    )
    windows = [
        col("agreement").bitwiseAND((1 << rule.window) - 1 << shift)
        for shift in range(len(around) - rule.window + 1)
    ]
    needed = col("window") - floor(col("window") * rule.substitutions / rule.window)
    passing = (
        when(bit_count(bits) >= col("needed"), bits).otherwise(0) for bits in windows
    )
    overlap = col("overlap")

    def step_of_highest(bits: Column) -> Column:
        return around.start + F.length(F.bin(bits)) - 1

    return (
        pairs.withColumn("needed", needed)
        # As a generator, the comparison is made once instead of being inlined into every window.
        .withColumn("agreement", explode(array(agreement)))
        .withColumn("overlap", reduce(lambda some, more: some.bitwiseOR(more), passing))
        .filter(overlap != 0)
        .select(
            "context",
            "pattern",
            "is_short",
            step_of_highest(overlap.bitwiseAND(-overlap)).alias("first"),
            step_of_highest(overlap).alias("last"),
            greatest(lit(0), *map(bit_count, windows)).alias("best_window"),
        )
        .distinct()
    )
