"""Reference definitions of the queries, as plain DuckDB SQL over the archive tables.

Each statement is stored under the query's name in the ``sql`` directory of the query's package.
The statements favor clarity over scalability, and the tests validate the Spark code against them.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql_definition(query: Callable) -> bool:
    """Return whether the query has reference SQL, which requires an exactly specified result."""
    return _get_sql_path(query).is_file()


def get_sql_definition(query: Callable) -> str:
    """Return the query's reference SQL as a self-contained statement."""
    return with_shared_relations(_get_sql_path(query).read_text(encoding="utf-8"))


def with_shared_relations(statement: str) -> str:
    """Wrap a statement so it can reference the relations defined in ``vocabulary.sql``."""
    shared_sql = (files(__package__) / "vocabulary.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{statement}\n)"


def _get_sql_path(query: Callable) -> Traversable:
    package = query.__module__.rpartition(".")[0] or __package__
    return files(package) / "sql" / f"{query.__name__}.sql"
