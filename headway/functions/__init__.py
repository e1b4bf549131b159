"""Reusable Column expressions. Everything here stays inside Spark's JVM
expression engine (no Python UDFs), so it is code-generated with the rest of a
stage."""
