"""Column expressions that use only built-in Spark functions and support code generation.

Arguments are SQL expressions, usually just column names. Spark parses a SQL expression in one call,
whereas composing it in Python costs a JVM round trip per operator.
"""
