"""Tillhouse: build and incrementally update a retail star schema from CSV files with Spark."""

from tillhouse.plans.options import LoadOptions
from tillhouse.plans.warehouse.backlog import load_backlog
from tillhouse.plans.warehouse.incremental import catch_up, incremental_load
from tillhouse.plans.warehouse.initial import initial_load
from tillhouse.plans.warehouse.repair import repair_unknown_members
from tillhouse.plans.warehouse.schema import create_warehouse
from tillhouse.session import build_session
from tillhouse.sources.staging import Batch, Staging
from tillhouse.storage.tables import TableStore

__version__ = "0.2.0"

__all__ = [
    "Batch",
    "LoadOptions",
    "Staging",
    "TableStore",
    "build_session",
    "catch_up",
    "create_warehouse",
    "incremental_load",
    "initial_load",
    "load_backlog",
    "repair_unknown_members",
]
