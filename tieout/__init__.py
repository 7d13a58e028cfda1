"""tieout: payment reconciliation on Spark.

Follows money along invoice -> captured payment -> PSP settlement -> bank
receipt -> ledger posting, values it in EUR at an as-of reference rate, and
turns every disagreement into a classified exception, with daily KPIs,
data-quality checks and billing, payout and posting calculations.

Sub-packages:

- ``functions``: column expressions (exact money, UTC dates, CSV text).
- ``sources``: reading source tables, current-row merges, delivery checks,
  CSV extracts, the reference-rate feed and versioned table writes.
- ``operators``: staging, as-of valuation, matching, facts, controls, KPIs,
  quality checks and postings, each a function of DataFrames.
- ``plans``: jobs that compose operators over a source folder.
- ``streaming``: Structured Streaming versions of ingestion and matching.
"""

from tieout.policy import Policy

__all__ = ["Policy"]
