"""Scalar functions composed from Spark built-ins.

Each takes column names or SQL expressions and returns an SQL expression for `selectExpr`, `where` or `F.expr`. This
sends the whole expression to the JVM in one call, which matters for streams that rebuild their plan every micro-batch.
"""
