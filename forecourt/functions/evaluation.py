"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive ``expr`` once per row, even if downstream filters reference it. Use in ``withColumn``.

    Predicate pushdown inlines a projected expression into the filter, which would parse every price twice. Spark does
    not inline generator output, and filters on other columns are still pushed down to the scan.
    """
    return explode(array(expr))
