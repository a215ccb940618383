"""Persistent catalog views that stay current with their source tables and the current date.

Views read from aliases, and each alias points to an input table or a stored table. Dates are not
hardcoded: each query uses the current date unless the session sets ``REPORT_DATE_CONF_KEY``.

The DDL statements are also saved as a SQL script, which an application without a metastore can
replay to restore the catalog objects.
"""

import hashlib
import re
import threading
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cuadre.parameters import ParameterError, require
from cuadre.sources.catalog import CatalogTable, get_database_name, quote_sql_string
from cuadre.sources.definitions import ALIASES, SharedFunction, View, fill_placeholders
from cuadre.sources.folders import Folder
from cuadre.sources.inputs import Inputs
from cuadre.sources.schemas import INPUT_SCHEMAS
from cuadre.sources.tables import list_data_folders

# Spark exposes only catalog-scoped settings of the querying session to a view.
REPORT_DATE_CONF_KEY = "spark.sql.catalog.spark_catalog.reportDay"

# Spark substitutes ${...} whenever it parses SQL. Creating a view substitutes only the dollar sign,
# which defers substitution of the session's report date to query time.
_SET_DOLLAR_SQL = "SET cuadre.dollar=$"
_TODAY_SQL = f"coalesce(date(nullif('${{cuadre.dollar}}{{{REPORT_DATE_CONF_KEY}}}', '')), current_date())"

# Concurrent jobs share aliases, the DDL script and their session's report date.
_CATALOG_LOCK = threading.RLock()

# Maps (object kind, name) to a DDL statement. Objects are created in _OBJECT_KINDS order.
DdlScript = dict[tuple[str, str], str]
_OBJECT_KINDS = ("table", "function", "alias", "view")
_STATEMENT_PATTERN = re.compile(
    r"^-- (\w+) (\w+)\n(.*?);\n\n", re.DOTALL | re.MULTILINE
)


class AliasInUseError(ParameterError):
    """Raised when a job tries to repoint an alias that a view depends on."""


class ViewCatalog:
    """Manages a warehouse's views, aliases and functions in a dedicated catalog database."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._database = get_database_name(path)
        self._preamble = (
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {quote_sql_string(path)}",
            _SET_DOLLAR_SQL,
        )

    def public_name(self, name: str) -> str:
        """Return the qualified name of a view, alias or function, usable from any session."""
        return f"{self._database}.{name}"

    def publish(self, view: View, inputs: Inputs) -> None:
        """Create or replace a view, its aliases and its functions, skipping unchanged ones."""
        names = [*ALIASES.values(), *[function.name for function in view.functions]]
        sql = fill_placeholders(
            view.whole_sql,
            {n: self.public_name(n) for n in names} | {"today": _TODAY_SQL},
        )
        dependencies = self._aliases(view.inputs, inputs) | self._functions(
            view.functions
        )
        self._define(
            dependencies | {("view", view.name): self._view_statement(view.name, sql)}
        )

    def publish_functions(self, functions: Sequence[SharedFunction]) -> dict[str, str]:
        """Register SQL functions and return the qualified name of each."""
        self._define(self._functions(functions))
        return {
            function.name: self.public_name(function.name) for function in functions
        }

    def publish_table(self, name: str, table: CatalogTable) -> None:
        """Register an alias for the current snapshot of a stored report."""
        self._define(self._stored_alias(name, table.versions.path, table.read().schema))

    def read_inputs(self, inputs: Inputs, *tables: str) -> list[DataFrame]:
        """Register aliases for the input tables and read each table through its alias."""
        with _CATALOG_LOCK:
            self._define(self._aliases(tables, inputs))
            return [self.read(ALIASES[table]) for table in tables]

    def read(self, name: str, report_date: date | None = None) -> DataFrame:
        """Read a view as of ``report_date``, defaulting to the session's report date or today.

        An explicit date stays fixed in the returned DataFrame.
        """
        conf = self._spark.conf
        with _CATALOG_LOCK:
            if conf.get("spark.sql.filesourceTableRelationCacheSize") != "0":
                for table in _get_object_names(self._load(), "table"):
                    self._spark.catalog.refreshTable(self.public_name(table))
            previous_date = conf.get(REPORT_DATE_CONF_KEY, "")
            conf.set(REPORT_DATE_CONF_KEY, str(report_date or previous_date))
            try:
                return self._spark.table(self.public_name(name))
            finally:
                conf.set(REPORT_DATE_CONF_KEY, previous_date)

    def drop(self, name: str) -> None:
        """Drop a view, releasing any aliases that only it depends on. No data is modified."""
        with _CATALOG_LOCK:
            script = self._load()
            require(("view", name) in script, f"there is no view {name!r}")
            self._spark.sql(f"DROP VIEW IF EXISTS {self.public_name(name)}")
            self._save(
                {key: ddl for key, ddl in script.items() if key != ("view", name)}
            )

    def restore(self) -> list[str]:
        """Recreate missing objects from the DDL script and return all view and alias names."""
        with _CATALOG_LOCK:
            self._run(script := self._load())
        return sorted(
            _get_object_names(script, "view") + _get_object_names(script, "alias")
        )

    def follow(self, path: str) -> None:
        """Refresh the aliases of the stored table at ``path`` to point to its current files."""
        with _CATALOG_LOCK:
            script = self._load()
            for table, alias in ALIASES.items():
                if _parse_alias_path(
                    script.get(("alias", alias), "")
                ) == quote_sql_string(path):
                    schema = StructType.fromDDL(INPUT_SCHEMAS[table])
                    self._define(self._stored_alias(alias, path, schema))

    def _functions(self, functions: Iterable[SharedFunction]) -> DdlScript:
        return {
            ("function", function.name): (
                f"CREATE OR REPLACE FUNCTION {self.public_name(function.name)}"
                f"({function.parameters})\nRETURN {function.body(self._spark)}"
            )
            for function in functions
        }

    def _aliases(self, tables: Iterable[str], inputs: Inputs) -> DdlScript:
        script: DdlScript = {}
        for table in tables:
            path = Folder(self._spark, inputs.path(table)).absolute_path()
            build_ddl = (
                self._stored_alias if inputs.is_bound(table) else self._input_alias
            )
            script |= build_ddl(
                ALIASES[table], path, StructType.fromDDL(INPUT_SCHEMAS[table])
            )
        return script

    def _input_alias(self, alias: str, path: str, schema: StructType) -> DdlScript:
        table = f"{alias}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
        return {
            ("table", table): (
                f"CREATE TABLE IF NOT EXISTS {self.public_name(table)} ({schema.toDDL()})\n"
                f"USING parquet LOCATION {quote_sql_string(path)}"
            ),
            ("alias", alias): self._view_statement(
                alias, f"SELECT * FROM {self.public_name(table)}", path
            ),
        }

    def _stored_alias(self, alias: str, path: str, schema: StructType) -> DdlScript:
        folders = [
            folder.removeprefix(f"{path}/")
            for folder in list_data_folders(self._spark, path)
        ]
        if folders:
            path_glob = f"{path}/{{{','.join(sorted(folders))}}}".replace("`", "``")
            sql = f"SELECT {', '.join(schema.names)} FROM parquet.`{path_glob}`"
        else:
            null_columns = [
                f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}" for c in schema
            ]
            sql = f"SELECT {', '.join(null_columns)} WHERE false"
        return {("alias", alias): self._view_statement(alias, sql, path)}

    def _view_statement(
        self, name: str, sql: str, source_path: str | None = None
    ) -> str:
        comment = f"COMMENT {quote_sql_string(source_path)}\n" if source_path else ""
        # A pay raise widens the salary type, and views should adopt it rather than cast it back.
        header = (
            f"CREATE OR REPLACE VIEW {self.public_name(name)} WITH SCHEMA EVOLUTION"
        )
        return f"{header}\n{comment}AS {sql.strip()}"

    def _define(self, definitions: DdlScript) -> None:
        with _CATALOG_LOCK:
            script = self._load()
            changed = {
                key: ddl for key, ddl in definitions.items() if script.get(key) != ddl
            }
            for key in changed.keys() & script.keys():
                if _parse_alias_path(script[key]) != _parse_alias_path(changed[key]):
                    self._refuse_if_read(key[1], script)
            self._run(script | changed, changed)
            if changed:
                self._save(script | changed)

    def _refuse_if_read(self, alias: str, script: DdlScript) -> None:
        alias_pattern = re.compile(rf"{re.escape(self.public_name(alias))}\b")
        if dependent_views := [
            v
            for v in _get_object_names(script, "view")
            if alias_pattern.search(script["view", v])
        ]:
            raise AliasInUseError(
                f"the views {dependent_views} read {alias} from {_parse_alias_path(script['alias', alias])};"
                " bind the same table, drop those views, or use another output folder"
            )

    def _run(self, script: DdlScript, changed: Iterable[tuple[str, str]] = ()) -> None:
        """Execute the DDL for objects that are in ``changed`` or missing from the catalog."""
        catalog = self._spark.catalog

        def should_run(kind: str, name: str) -> bool:
            exists = (
                catalog.functionExists if kind == "function" else catalog.tableExists
            )
            return (kind, name) in changed or not exists(self.public_name(name))

        if pending := [
            ddl for key, ddl in _sort_statements(script) if should_run(*key)
        ]:
            for statement in (*self._preamble, *pending):
                self._spark.sql(statement)

    def _files(self) -> list[str]:
        return [
            name for name in self._folder.names() if re.fullmatch(r"\d+\.sql", name)
        ]

    def _load(self) -> DdlScript:
        text = "".join(map(self._folder.read_text, self._files()[-1:]))
        return {
            (kind, name): statement
            for kind, name, statement in _STATEMENT_PATTERN.findall(text)
        }

    def _save(self, script: DdlScript) -> None:
        version = (
            max((int(name.removesuffix(".sql")) for name in self._files()), default=0)
            + 1
        )
        labelled_ddl = [
            f"-- {kind} {name}\n{ddl}" for (kind, name), ddl in _sort_statements(script)
        ]
        text = "".join(
            f"{statement};\n\n" for statement in (*self._preamble, *labelled_ddl)
        )
        self._folder.write_text(f"{version:08d}.sql", text)


def _sort_statements(script: DdlScript) -> list[tuple[tuple[str, str], str]]:
    return sorted(script.items(), key=lambda entry: _OBJECT_KINDS.index(entry[0][0]))


def _get_object_names(script: DdlScript, object_kind: str) -> list[str]:
    return [name for kind, name in script if kind == object_kind]


def _parse_alias_path(statement: str) -> str | None:
    """Extract an alias's source path from its DDL statement, as a SQL literal."""
    return next(iter(re.findall(r"^COMMENT (.*)$", statement, re.MULTILINE)), None)
