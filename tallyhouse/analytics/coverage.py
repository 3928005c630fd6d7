"""Coverage statistics for municipal results: distinct counts and most frequent list names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import normalize_list_name, extract_station_code
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.plans.lines import explode_headers
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

# 2**14 registers give a standard error of about 0.8%.
SKETCH_BITS = 14
FREQUENT_ITEM_SUPPORT = 0.004


def approx_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct towns, stations and list names per year and overall.

    A single scan builds HyperLogLog sketches per year. These are merged into the overall row,
    which has a null year.
    """
    cells = read_table(spark, source, "municipal_lines").select(
        "annee", "ville", "bureau", F.posexplode_outer("colonnes.colonne")
    )
    is_first_cell = F.coalesce("pos", F.lit(0)) == 0
    # HLL sketches ignore empty strings, so pad every value with a space.
    sketch_inputs = {
        "n_towns": F.when(is_first_cell, F.concat(F.lit(" "), "ville")),
        "n_stations": F.when(
            is_first_cell, F.concat(extract_station_code("bureau"), F.lit(" "), "ville")
        ),
        "n_lists": F.concat(F.lit(" "), normalize_list_name("col")),
    }
    sketch_aggs = [
        F.hll_sketch_agg(value, SKETCH_BITS).alias(name)
        for name, value in sketch_inputs.items()
    ]
    yearly = materialize(
        cells.groupBy("annee").agg(
            F.count_if(is_first_cell).alias("n_rows"), *sketch_aggs
        )
    )
    union_aggs = [F.hll_union_agg(name).alias(name) for name in sketch_inputs]
    overall = yearly.agg(sum_or_zero("n_rows").alias("n_rows"), *union_aggs)
    combined = yearly.unionByName(overall, allowMissingColumns=True)
    return combined.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_inputs}
    )


def approx_frequent_lists(
    spark: SparkSession, source: str, share: float = FREQUENT_ITEM_SUPPORT
) -> DataFrame:
    """Return the list names that account for at least `share` of all cells.

    A wrong alias has the most impact on these names. Headers repeat on every line of a file, so
    map-side aggregation keeps the shuffle small enough to compute exact counts.
    """
    headers = explode_headers(read_table(spark, source, "municipal_lines")).dropna()
    label_counts = (
        headers.groupBy("colonne")
        .count()
        .groupBy(normalize_list_name("colonne").alias("label"))
        .agg(F.sum("count").alias("n_cells"))
    )
    labels, metrics = materialize_with_metrics(
        label_counts, total=sum_or_zero("n_cells")
    )
    frequent_labels = labels.filter(
        F.col("n_cells") / max(metrics["total"], 1) >= share
    )
    return frequent_labels.withColumn(
        "total_cells", F.lit(metrics["total"]).cast("long")
    )
