"""Test helpers and simple, unoptimized reference implementations for validating the Spark jobs."""
