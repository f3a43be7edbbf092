"""Approximate aggregations using fixed-size sketches. They scan the raw comments once and shuffle only the sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    year,
)

from issuemill.functions.dates import utc_date
from issuemill.operators.combine import union_all
from issuemill.sources.scratch import staged
from issuemill.sources.tables import Table

# 2**14 registers give a standard error under 1% in at most 16 kB. Small sets are near-exact and use less space.
HLL_LG_CONFIG_K = 14

# A frequent-items sketch tracking this many keys has a count error below this fraction of all rows.
MAX_TRACKED_KEYS = 5_000
COUNT_ERROR = 0.0005

# Sketches are pre-aggregated into this many groups so that no single task has to merge them all.
MERGE_GROUPS = 64

_SKETCH_KEYS = ["repository", "year"]


def build_commenter_sketches(comments: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of commenters for each repository and year."""
    return (
        comments.dropna(subset=["user_id", "created_at", "repository"])
        .groupBy("repository", year(utc_date("created_at")).alias("year"))
        .agg(hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"))
    )


def merge_sketches(table: Table, sketches: DataFrame) -> None:
    """Union a load's sketches with the stored ones and upsert the result. The operation is idempotent."""
    if not table.exists():
        table.replace(sketches)
        return
    with staged(sketches.sparkSession, sketches) as incoming:
        combined = union_all(
            [incoming, table.read_matching(incoming.select(*_SKETCH_KEYS))]
        )
        table.merge(
            combined.groupBy(*_SKETCH_KEYS).agg(
                hll_union_agg("sketch").alias("sketch")
            ),
            _SKETCH_KEYS,
        )


def estimate_distinct_commenters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct commenters per repository and year, per repository, per year and overall."""
    commenter_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("commenters")
    yearly_partials = sketches.groupBy(
        "year", pmod(xxhash64("repository"), MERGE_GROUPS)
    ).agg(hll_union_agg("sketch").alias("sketch"))
    grains = {
        "repository_year": sketches.select(
            *_SKETCH_KEYS, hll_sketch_estimate("sketch").alias("commenters")
        ),
        "repository": sketches.groupBy("repository").agg(commenter_count),
        "year": yearly_partials.groupBy("year").agg(commenter_count),
        "total": yearly_partials.agg(commenter_count),
    }
    return union_all(
        df.select(lit(grain).alias("grain"), "*") for grain, df in grains.items()
    )


def find_heavy_hitters(
    df: DataFrame, key_columns: dict[str, str], min_share: float
) -> DataFrame:
    """Find the values that occur in at least ``min_share`` of all rows, for each key column.

    ``key_columns`` maps each output ``kind`` to a column name. There are no false negatives, but a value that is below
    ``min_share`` by less than the sketch's error bound may also be returned.
    """
    keys = array(
        *(
            struct(lit(kind).alias("kind"), col(column).alias("key"))
            for kind, column in key_columns.items()
        )
    )
    sketch = expr(f"approx_top_k_accumulate(key, {MAX_TRACKED_KEYS})")
    most_frequent = expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary, {MAX_TRACKED_KEYS}), {MAX_TRACKED_KEYS})"
    )
    threshold = (min_share - COUNT_ERROR) * col("total_rows")
    return (
        df.select(inline(keys))
        .groupBy("kind", spark_partition_id() % MERGE_GROUPS)
        .agg(count("*").alias("row_count"), sketch.alias("summary"))
        .groupBy("kind")
        .agg(
            F.sum("row_count").alias("total_rows"), most_frequent.alias("most_frequent")
        )
        .select(
            "kind",
            inline("most_frequent").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(col("key_value").isNotNull() & (col("estimated_rows") >= threshold))
    )
