"""Refresh steps that can each run standalone against the tables in ``data_dir``.

Use them to debug an indicator by inspecting the output of a single stage: reading, filtering, name
and label transformation, aggregation or merging. Unless documented otherwise, a step covers all
releases and does not deduplicate repeated fetches.
"""
