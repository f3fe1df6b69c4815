"""Assemble WARC records into captures: a response with the request and metadata of its fetch.

Crawlers link these records with `WARC-Concurrent-To`, but differ in which record references which,
and may split them across files. Links are therefore resolved in both directions using joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gridtide.llm.rows import materialize
from gridtide.operators.components import connected_components
from gridtide.operators.joins import shuffled

_RESPONSE_TYPES = ("response", "revisit", "resource")
_COMPANION_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return a row of `response`, `requests` and `metadata` per response, revisit or resource.

    `records` is the output of `read_records`, or any projection with `record_id`, `record_type`
    and `concurrent_to`. Each record becomes a struct of the input columns, so drop unneeded
    payloads first. A request or metadata record is assigned to every response it is directly linked
    to. If there is none, it inherits the captures of the records it is transitively linked to.
    Other record types are ignored.

    Arrays are sorted and may be empty. A request or metadata record with no matching response or no
    id gets its own row with a null response. Duplicate responses each produce a row, while other
    records are deduplicated by id. Extra columns of any name become struct fields. A capture is
    never split, so it must fit in one row. Empty input returns no rows.
    """
    record_type = col("record_type")
    records = materialize(
        records.filter(record_type.isin(*_RESPONSE_TYPES, *_COMPANION_TYPES))
    )
    responses = records.filter(record_type.isin(*_RESPONSE_TYPES))
    companions = records.filter(record_type.isin(*_COMPANION_TYPES))

    capture_mapping = _map_companions_to_captures(records, responses, companions)
    assigned = _deduplicate_records(companions).join(
        shuffled(capture_mapping), "record_id", "left"
    )
    orphan_key = when(isnull("capture"), xxhash64("record")).alias("alone")
    grouped_companions = assigned.groupBy("capture", orphan_key).agg(
        sort_array(collect_set("record")).alias("companions")
    )
    captures = responses.select("record_id", struct("*")).toDF("capture", "response")
    empty_array = array().cast(grouped_companions.schema["companions"].dataType)

    def filter_by_type(name: str) -> Column:
        return F.filter(
            coalesce("companions", empty_array), lambda row: row["record_type"] == name
        )

    return (
        captures.join(shuffled(grouped_companions), "capture", "left")
        .unionByName(
            grouped_companions.filter(isnull("capture")), allowMissingColumns=True
        )
        .select(
            "response",
            filter_by_type("request").alias("requests"),
            filter_by_type("metadata").alias("metadata"),
        )
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add `original`, the capture a revisit refers to; null for non-revisits or if it is missing.

    Each input row appears exactly once, even if it or its original is duplicated.
    """
    captures = materialize(captures)
    revisits = captures.filter(isnotnull("response.refers_to"))
    referenced_ids = revisits.select(
        col("response.refers_to").alias("wanted")
    ).distinct()
    originals = materialize(
        captures.select("response.record_id", struct("*"))
        .toDF("wanted", "original")
        .join(referenced_ids, "wanted", "left_semi")
        .dropDuplicates(["wanted"])
    )
    resolved = revisits.join(
        originals, col("response.refers_to") == col("wanted"), "left"
    )
    non_revisits = captures.filter(isnull("response.refers_to"))
    return resolved.drop("wanted").unionByName(non_revisits, allowMissingColumns=True)


def _deduplicate_records(companions: DataFrame) -> DataFrame:
    """Return one `record` per id, keeping all records with a null id."""
    records = companions.select("record_id", struct("*").alias("record"))
    by_id = records.filter(isnotnull("record_id")).groupBy("record_id")
    return by_id.agg(F.min("record").alias("record")).union(
        records.filter(isnull("record_id"))
    )


def _map_companions_to_captures(
    records: DataFrame, responses: DataFrame, companions: DataFrame
) -> DataFrame:
    """Map each companion's `record_id` to the id of every `capture` it belongs to."""
    references = records.select("record_id", explode("concurrent_to").alias("other"))
    links = references.union(references.select("other", "record_id"))
    companion_ids = shuffled(companions.select("record_id"))
    links = materialize(links.join(companion_ids, "record_id", "left_semi").distinct())
    response_ids = responses.select(col("record_id").alias("other"))
    direct = links.join(shuffled(response_ids), "other", "left_semi")
    direct = materialize(direct.select("record_id", col("other").alias("capture")))
    unmatched = materialize(links.join(shuffled(direct), "record_id", "left_anti"))
    return (
        direct
        if unmatched.isEmpty()
        else direct.unionByName(
            materialize(_resolve_transitive_captures(unmatched, direct))
        )
    )


def _resolve_transitive_captures(unmatched: DataFrame, direct: DataFrame) -> DataFrame:
    """Map companions with no direct response to the captures their connected component reaches."""
    ids = unmatched.select("record_id").distinct()
    nodes = shuffled(materialize(ids.withColumn("node", monotonically_increasing_id())))
    links = unmatched.join(nodes, "record_id")
    edges = links.join(nodes.toDF("other", "next"), "other").select(
        "node", "next", col("node")
    )
    components = connected_components(edges.toDF("node", "other", "place"))
    component_id = coalesce("component", "node").alias("chain")
    component_links = materialize(
        links.join(components, "node", "left").select(
            "record_id", "other", component_id
        )
    )
    reachable = component_links.join(shuffled(direct.toDF("other", "capture")), "other")
    members = component_links.select("chain", "record_id").distinct()
    return members.join(reachable.select("chain", "capture").distinct(), "chain").drop(
        "chain"
    )
