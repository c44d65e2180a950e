"""Scalar functions that take and return Spark SQL expression strings, so evaluation stays in the JVM.

Use them wherever Spark accepts SQL: ``df.selectExpr(f"{strip('title')} AS title")``.
"""
