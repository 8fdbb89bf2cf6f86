"""Fuzzy match free-text place names to the official list, tolerating case, accents and typos.

Each official name is split into `max_edits + 1` segments. Any name within that edit distance must
contain one segment unchanged, shifted by at most `max_edits` characters (Li et al., "Pass-Join",
2011). An equi-join on segments therefore finds every match within `max_edits` without a cross join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions.text import normalize_place_name
from caselake.operators.lookup import materialize_lookup, join_null_safe
from caselake.records import DEPARTMENT, MUNICIPALITY_CODE, MUNICIPALITY_NAME
from caselake.storage import materialize


def match_municipalities(
    df: DataFrame, municipalities: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy match names and add the best match's `ciudad_municipio`, `edits` and `ambiguous`.

    Candidates are ranked by edit distance, then matching department, then lowest code. `ambiguous`
    is true when the code broke a tie. Each distinct spelling is matched only once.
    """
    match_keys = ["_name", "_department"]
    normalized = df.withColumns(
        {
            "_name": normalize_place_name(MUNICIPALITY_NAME),
            "_department": normalize_place_name(DEPARTMENT),
        }
    )
    spellings = materialize(normalized.select(*match_keys).distinct())
    names = spellings.select("_name").filter(F.col("_name") != "").distinct()

    department_mismatch = ~F.coalesce(
        F.col("_department") == F.col("official_department"), F.lit(False)
    )
    rank_window = Window.partitionBy(*match_keys).orderBy("edits", department_mismatch)
    best_matches = (
        spellings.join(
            _find_match_candidates(names, municipalities, max_edits), "_name"
        )
        .withColumn("rank", F.rank().over(rank_window))
        .filter(F.col("rank") == 1)
        .groupBy(*match_keys)
        .agg(
            F.min(MUNICIPALITY_CODE).alias(MUNICIPALITY_CODE),
            F.min("edits").alias("edits"),
            (F.count("*") > 1).alias("ambiguous"),
        )
    )
    return join_null_safe(
        normalized, materialize_lookup(best_matches), match_keys
    ).drop(*match_keys)


def with_official_places(df: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Replace each row's department, municipality name and code with the official values.

    This prevents typos from splitting a department into several groups in reports. Places are
    resolved by known code, falling back to an unambiguous name match; `placed_by` is 'code',
    'name' or null. Unresolved rows keep their original values.
    """
    place_columns = [DEPARTMENT, MUNICIPALITY_CODE, MUNICIPALITY_NAME]
    spellings = materialize(df.select(*place_columns).distinct())
    known_codes = municipalities.select(F.col(MUNICIPALITY_CODE).alias("known_code"))
    known_code = F.col("known_code")
    matched_code = F.when(~F.col("ambiguous"), F.col(MUNICIPALITY_CODE))
    resolved = (
        match_municipalities(
            spellings.withColumnRenamed(MUNICIPALITY_CODE, "sent_code"), municipalities
        )
        .join(known_codes, F.col("sent_code") == known_code, "left")
        .select(
            DEPARTMENT,
            F.col("sent_code").alias(MUNICIPALITY_CODE),
            MUNICIPALITY_NAME,
            F.coalesce(known_code, matched_code).alias("_code"),
            F.when(known_code.isNull(), "name").otherwise("code").alias("placed_by"),
        )
    )
    official_places = municipalities.select(
        F.col(MUNICIPALITY_CODE).alias("_code"),
        F.struct(*place_columns).alias("_official"),
    )
    return (
        join_null_safe(
            df,
            materialize_lookup(resolved.join(official_places, "_code").drop("_code")),
            place_columns,
        )
        .withColumns(
            {name: F.coalesce(F.col("_official")[name], name) for name in place_columns}
        )
        .drop("_official")
    )


def _find_match_candidates(
    names: DataFrame, municipalities: DataFrame, max_edits: int
) -> DataFrame:
    """Return all (normalized name, municipality) pairs within Levenshtein distance `max_edits`."""
    num_segments = max_edits + 1

    def explode_range(first: int, last: int) -> Column:
        return F.explode(F.sequence(F.lit(first), F.lit(last)))

    start = F.floor(F.col("length") * F.col("piece_no") / num_segments).cast("int")
    end = F.floor(F.col("length") * (F.col("piece_no") + 1) / num_segments).cast("int")

    official_segments = (
        municipalities.select(
            MUNICIPALITY_CODE,
            normalize_place_name(MUNICIPALITY_NAME).alias("official_name"),
            normalize_place_name(DEPARTMENT).alias("official_department"),
        )
        .withColumn("length", F.length("official_name"))
        .withColumn("piece_no", explode_range(0, max_edits))
        .withColumn("piece", F.substring("official_name", start + 1, end - start))
    )
    shifted_start = start + F.col("shift")
    input_segments = (
        names.withColumn("growth", explode_range(-max_edits, max_edits))
        .withColumn("shift", explode_range(-max_edits, max_edits))
        # A shift costs edits before the segment; the remaining length difference costs edits after it.
        .filter(F.abs("shift") + F.abs(F.col("growth") - F.col("shift")) <= max_edits)
        .withColumn("length", F.length("_name") - F.col("growth"))
        .withColumn("piece_no", explode_range(0, max_edits))
        .filter(shifted_start >= 0)
        .withColumn("piece", F.substring("_name", shifted_start + 1, end - start))
    )
    edit_distance = F.levenshtein("_name", "official_name", max_edits)
    return (
        input_segments.join(official_segments, ["length", "piece_no", "piece"])
        .select(
            "_name",
            MUNICIPALITY_CODE,
            "official_department",
            edit_distance.alias("edits"),
        )
        .filter(F.col("edits") >= 0)
        .distinct()
    )
