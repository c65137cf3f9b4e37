"""Survey question coverage by vintage."""

from pyspark.sql import DataFrame

from tallylake.codebook import VINTAGES
from tallylake.operators.reshape import explode_literals, named


def build_question_grid(questions: DataFrame) -> DataFrame:
    """Build one row per vintage and question name seen in any vintage, with an `asked` flag.

    The grid distinguishes questions that were not asked from those that nobody answered.
    """
    return (
        questions.filter("qname IS NOT NULL")
        .withColumnRenamed("vintage", "listed_in")
        .withColumn("vintage", explode_literals(VINTAGES))
        .groupBy("vintage", "qname")
        .agg(
            *named(
                question="min(question) FILTER (WHERE listed_in = vintage)",
                qtype="min(qtype) FILTER (WHERE listed_in = vintage)",
            )
        )
        .selectExpr("*", "question IS NOT NULL AS asked")
    )
