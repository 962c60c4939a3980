"""Batch job entry points: each reads its input paths, applies the plans and writes its outputs."""
