"""Jobs that modify a stored warehouse. Each commits its changes atomically."""

from paystar.warehouse.derived import DerivedWarehouse, derive
from paystar.warehouse.loading import (
    build,
    load,
    load_dimension,
    load_files,
    reset,
    seed,
)
from paystar.warehouse.merging import merge, merge_batch_by_batch, refresh_from_files
from paystar.warehouse.staging import clear_staging, stage
from paystar.warehouse.state import published_star, settings_of

__all__ = [
    "DerivedWarehouse",
    "build",
    "clear_staging",
    "derive",
    "load",
    "load_dimension",
    "load_files",
    "merge",
    "merge_batch_by_batch",
    "published_star",
    "refresh_from_files",
    "reset",
    "seed",
    "settings_of",
    "stage",
]
