"""Builders of Spark SQL expression strings for `selectExpr`, `where` and `F.expr`.

Feature tables are wide. One string per column reaches the JVM in a single call, whereas the
same expression built from `Column` objects takes one call per operator.
"""
