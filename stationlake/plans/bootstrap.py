"""Bootstrap job: initialize the warehouse."""

import logging

from pyspark.sql import DataFrame

from stationlake.warehouse.dimension import insert_new_places
from stationlake.warehouse.store import Warehouse
from stationlake.warehouse.tables import DIM_MUNICIPALITIES

log = logging.getLogger(__name__)


def bootstrap(warehouse: Warehouse, catalog: DataFrame) -> None:
    """Create any missing layers, tables and views, and insert the catalog's places into the dimension table.

    Idempotent: a rerun preserves existing tables and rows, and only inserts places that are new to the catalog.
    """
    insert_new_places(warehouse.create_tables().create_views(), catalog)
    log.info(
        "The dimension of %s holds %d places",
        warehouse.location,
        warehouse.read(DIM_MUNICIPALITIES.name).count(),
    )
