"""The named jobs of the library, for running them by name (see ``python -m reachkit``)."""

from __future__ import annotations

from reachkit.plans import (activity, asset_plan, bloom_jobs, classify, events_reach, ingest, profiles, report,
                            segment_overlap, sessions, sketch_reach, view_counts)
from reachkit.streaming import jobs as stream_jobs

MODULES = [events_reach, view_counts, sketch_reach, report, segment_overlap, activity, ingest, profiles,
           bloom_jobs, classify, sessions, asset_plan, stream_jobs]

# Building blocks that share the job signature but return intermediate data or a stream.
NOT_JOBS = {"build_segment_filters", "build_stored_sketches", "catalog_specs", "classify_lines", "message_stream",
            "segment_members"}


def catalog() -> dict:
    """Job name -> function for every public job ``(spark, data_dir, ...) -> DataFrame`` in the plan modules."""
    import inspect

    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in NOT_JOBS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))
