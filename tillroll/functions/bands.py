"""Age bands, as a column expression and as a SQL function callable by name.

Three banding rules are in use:

* ``standard``: 1-14 Child, 15-24 Youth, 25-64 Adult, anything else (zero and
  negatives included) Senior.
* ``archived``: as standard, but the youngest band is called Children.
* ``lower``: 0-14 child, 15-24 youth, 25-64 adult, 65 and over senior,
  negatives the empty string.

A NULL age always gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

VARIANTS = ("standard", "archived", "lower")


def _case_sql(age: str, variant: str) -> str:
    if variant == "lower":
        return (f"CASE WHEN {age} IS NULL THEN NULL WHEN {age} < 0 THEN '' "
                f"WHEN {age} <= 14 THEN 'child' WHEN {age} <= 24 THEN 'youth' "
                f"WHEN {age} <= 64 THEN 'adult' ELSE 'senior' END")
    young = "Children" if variant == "archived" else "Child"
    return (f"CASE WHEN {age} IS NULL THEN NULL WHEN {age} BETWEEN 1 AND 14 THEN '{young}' "
            f"WHEN {age} BETWEEN 15 AND 24 THEN 'Youth' WHEN {age} BETWEEN 25 AND 64 THEN 'Adult' "
            f"ELSE 'Senior' END")


def age_group(age: Column | str, variant: str = "standard") -> Column:
    """The age band of ``age`` under one of the three rules."""
    if variant not in VARIANTS:
        raise ValueError(f"unknown age band variant {variant!r}; expected one of {VARIANTS}")
    return _bands(F.col(age) if isinstance(age, str) else age, variant)


def _bands(age: Column, variant: str) -> Column:
    if variant == "lower":
        return (F.when(age.isNull(), F.lit(None)).when(age < 0, F.lit("")).when(age <= 14, F.lit("child"))
                .when(age <= 24, F.lit("youth")).when(age <= 64, F.lit("adult")).otherwise(F.lit("senior")))
    young = "Children" if variant == "archived" else "Child"
    return (F.when(age.isNull(), F.lit(None)).when(age.between(1, 14), F.lit(young))
            .when(age.between(15, 24), F.lit("Youth")).when(age.between(25, 64), F.lit("Adult"))
            .otherwise(F.lit("Senior")))


def register_age_group(spark: SparkSession, variant: str = "standard", name: str = "age_group") -> str:
    """Registers ``name(age INT) -> STRING`` as a temporary SQL function; returns the name."""
    if variant not in VARIANTS:
        raise ValueError(f"unknown age band variant {variant!r}; expected one of {VARIANTS}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(age INT) RETURNS STRING "
              f"RETURN {_case_sql('age', variant)}")
    return name
