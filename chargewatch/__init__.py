"""Weekly subscription-billing audit on Spark.

The package answers one question at any scale: for every country and service,
how many subscribers who were active for the whole review week were charged
0, 1, 2, ... times?  A large zero bucket points at missed revenue.

Layout:

* ``sources``   -- typed readers for the subscription platforms, the charge
                   warehouse, the review rule sheet and stored snapshots.
* ``functions`` -- column expressions (week arithmetic, identifier text,
                   threshold parsing) shared by the operators.
* ``operators`` -- pure DataFrame -> DataFrame steps of the audit.
* ``plans``     -- the composed jobs, one function per published result.
* ``sinks``     -- versioned writers for reports, exports and tables.
* ``streaming`` -- Structured Streaming versions of the usage counters.
"""

from chargewatch.config import AuditConfig, WeekSpan

__all__ = ["AuditConfig", "WeekSpan"]
