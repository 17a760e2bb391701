"""airgrid: a Spark job library that turns landed broadcast schedules into
clean, enriched and numbered programme listings.

Every operator is a function from DataFrames to a DataFrame, built from
Spark SQL expressions, joins, windows and aggregates.  Network fetching is
outside the library: it emits request tables and consumes landed response
tables (HTML pages, JSON bodies, language-model replies).
"""

SENTINEL = "정보 없음"  # "no information": a value, not a blank
PLACEHOLDER = "비어 있음"  # "empty": marks blank fields inside a prompt


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python tasks need no installed copy on executors."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:  # Spark absent: nothing to ship
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
