"""Match answer columns to their survey questions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr, substring

from tallylake.codebook import PUBLISHER_COLUMNS
from tallylake.functions.sqltext import literals
from tallylake.functions.text import plain_wording
from tallylake.operators.reshape import named

# Shorter question names are too likely to match the prefix of an unrelated column.
MIN_PREFIX_LENGTH = 3
# Maximum length of a column description.
MAX_WORDING_LENGTH = 600


def match_questions(columns_df: DataFrame, questions_df: DataFrame) -> DataFrame:
    """Return the `relation`, `qname` and `wording` for each distinct `vintage` and `column_name`.

    Uses a longest prefix match against question names in the same vintage. Each column name
    is exploded into its prefixes, which turns the lookup into an equi-join.
    """
    is_publisher_column = f"column_name IN ({literals(PUBLISHER_COLUMNS)})"
    lengths = f"sequence(least({MIN_PREFIX_LENGTH}, length(column_name)), length(column_name))"
    prefixes = f"IF({is_publisher_column}, NULL, transform({lengths}, n -> left(column_name, n)))"
    candidates_df = questions_df.groupBy("vintage", "qname").agg(
        *named(candidate="struct(length(qname), qname, min(question) AS question)")
    )
    relation = f"""CASE WHEN {is_publisher_column} THEN 'publisher'
                        WHEN best.qname = column_name THEN 'exact'
                        WHEN best IS NOT NULL THEN 'item'
                        ELSE 'none' END"""
    wording = substring(plain_wording("best.question"), 1, MAX_WORDING_LENGTH)
    return (
        columns_df.select("vintage", "column_name")
        .filter("column_name IS NOT NULL")
        .distinct()
        .withColumn("qname", explode_outer(expr(prefixes)))
        .join(candidates_df, ["vintage", "qname"], "left")
        .groupBy("vintage", "column_name")
        .agg(*named(best="max(candidate)"))
        .select(
            "vintage",
            "column_name",
            *named(relation=relation, qname="best.qname", wording=wording),
        )
    )


def explode_header_columns(batches_df: DataFrame) -> DataFrame:
    """Explode each batch's header into one (`vintage`, `column_name`) row per column."""
    return batches_df.selectExpr("vintage", "explode(column_names) AS column_name")
