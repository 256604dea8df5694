"""Catalog of all jobs, keyed by name."""

from bankloom.jobs import (
    analytics,
    audits,
    database,
    estimates,
    files,
    layers,
    linking,
    maintenance,
    models,
    published,
    registry,
    streams,
    updates,
    warehouse,
)

MODULES = (
    layers,
    warehouse,
    database,
    files,
    registry,
    updates,
    maintenance,
    streams,
    audits,
    published,
    analytics,
    estimates,
    linking,
    models,
)

JOBS = {job.__name__: job for module in MODULES for job in module.JOBS}
