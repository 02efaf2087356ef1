"""Brute-force, row-by-row reference models of the jobs, sharing no logic with the library.

Each model takes the tables (as lists of dicts) and the settings, and returns rows as tuples.
"""

from tests.model import clips, files, flac, lossy, manifests, runs


def get_reference_model(job_name: str):
    """Return the reference model for a job, or None if the job has no fixed expected result."""
    modules = clips, files, flac, lossy, manifests, runs
    candidates = (getattr(module, job_name, None) for module in modules)
    return next(filter(None, candidates), None)
