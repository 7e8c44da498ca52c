"""Scalar expression builders. They return Spark SQL strings, so evaluation stays inside the JVM."""
