"""emberlog: game data as Spark tables.

Turns packed application data into queryable tables and keeps derived
reports current: archive manifests with lineage, multilingual text tables,
rule-based name resolution, published catalogs, and progress and equipment
reports computed from bitmap-encoded save snapshots.

Every operator is a plain function over DataFrames (``DataFrame -> DataFrame``
or ``Column -> Column``). The ``plans`` package wires operators to tables read
from a folder of Parquet files.
"""

LANGS = ("zhocn", "jpnjp", "engus")
"""Default languages of the text tables, in output column order."""

__all__ = ["LANGS"]


def _ship_functions_by_value() -> None:
    """Serialise this package's functions by value for Python workers.

    Arrow-batched helpers run in executor Python processes; pickling them by
    value means the package need not be installed on every executor.
    """
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_functions_by_value()
