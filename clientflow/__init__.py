"""clientflow: business-account transactions to client lifecycle reports on Spark.

Layers
------
bronze  raw transaction text, exactly as delivered (``sources``)
silver  typed, validated, flagged and repaired rows (``operators.silver``)
gold    one row per client and month with money in/out and banking activity
        (``operators.gold``)
reports monthly active clients, lifecycle summary and matrix (``operators.lifecycle``)

Every function takes and returns DataFrames, so Catalyst sees one plan per job.
"""

from clientflow.rules import DEFAULT_RULES, ProductRules

__all__ = ["DEFAULT_RULES", "ProductRules"]
