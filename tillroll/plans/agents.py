"""Outcomes of negotiation sessions per agent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# Agreement values read as a yes.
AGREED = ("YES", "Y", "TRUE", "1")


def agent_outcomes(sessions: DataFrame, agent: str = "agent", offers: str = "total_offers",
                   agreement: str = "agreement") -> DataFrame:
    """Per agent: number of sessions, share of sessions that ended in agreement, and mean offers.

    Blanks around an agent's name are ignored.  Agreement text is compared trimmed and
    case-insensitively; a NULL agreement counts as no agreement, and a NULL offer count is left out
    of the mean.
    """
    agreed = F.upper(F.trim(F.col(agreement))).isin(*AGREED)
    return (sessions.groupBy(F.trim(agent).alias("agent"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.avg(F.when(agreed, 1.0).otherwise(0.0)).alias("agreement_rate"),
                 F.avg(F.col(offers).cast("double")).alias("mean_offers"))
            .select("agent", "sessions", "agreement_rate", "mean_offers"))


def run_agent_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Outcomes of the sessions that took place."""
    return agent_outcomes(read_table(spark, tables, "agent_sessions").where("started IS NOT NULL"))


AGENT_OUTCOMES_SQL = """
SELECT trim(agent), count(*), avg(CASE WHEN agreement = 'Yes' THEN 1.0 ELSE 0.0 END), avg(total_offers)
FROM agent_sessions WHERE started IS NOT NULL GROUP BY 1
"""
