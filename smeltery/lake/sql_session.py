"""Run user SQL scripts and persist the schemas, tables and views they create across sessions.

Spark's default in-memory catalog is lost when the process exits, although the data files remain. Each
definition is therefore saved in the warehouse and registered again in the next session. Objects that still
exist in a metastore are skipped.
"""

import json
import re
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from smeltery.lake import catalog
from smeltery.lake.catalog import quote_literal, quote_identifier
from smeltery.lake.warehouse import LAYERS, Warehouse

SESSION_CATALOG = "spark_catalog"

_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_COMMENT = r"--[^\n]*|/\*.*?\*/"
_STATEMENT = re.compile(
    rf"(?:\s|;|{_COMMENT})*+((?:{_QUOTED}|{_COMMENT}|[^;])*)", re.DOTALL
)
_NON_DDL_STATEMENT = re.compile(
    r"(SELECT|WITH|FROM|INSERT|SHOW|DESC|DESCRIBE|EXPLAIN|SET|USE)\b", re.IGNORECASE
)
_CREATE_SCHEMA_STATEMENT = re.compile(
    r"CREATE\s+(SCHEMA|DATABASE|NAMESPACE)\b", re.IGNORECASE
)


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments. A script that starts with BEGIN is not split."""
    statements = [statement for statement in _STATEMENT.findall(script) if statement]
    return (
        [script]
        if statements and re.match(r"BEGIN\b", statements[0], re.IGNORECASE)
        else statements
    )


class SqlSession:
    """SQL access to one warehouse branch: its read-only published tables and objects previously created with SQL."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._folder = f"{warehouse.root}/_definitions/{warehouse.branch}"
        # Keyed by schema name or schema.table, ordered by last modification.
        self._definitions: dict[str, dict] = {}
        warehouse.files.make_folder(self._folder)
        for file_name in warehouse.files.names(self._folder):
            self._apply(
                json.loads(warehouse.files.read_text(f"{self._folder}/{file_name}"))
            )
        self._restore()

    def schemas(self) -> list[str]:
        """Return the names of the layer schemas and user-created schemas."""
        user_schemas = (
            name
            for name, definition in self._definitions.items()
            if definition["kind"] == "SCHEMA"
        )
        return sorted({*map(self._warehouse.schema_name, LAYERS), *user_schemas})

    def run(self, script: str, layer: str = "gold") -> DataFrame:
        """Run the statements in order, with ``layer`` as the default schema, and return the last result.

        A script may begin by creating the layer schemas itself. Execution stops at the first failing statement.
        """
        previous_schema = self.spark.catalog.currentDatabase()
        result = self.spark.range(0).select()
        is_initialized = False
        try:
            for statement in split_statements(script):
                if not is_initialized and not _CREATE_SCHEMA_STATEMENT.match(statement):
                    self._warehouse.create_schemas(*LAYERS)
                    self.spark.catalog.setCurrentDatabase(
                        self._warehouse.schema_name(layer)
                    )
                    is_initialized = True
                result = self._execute(statement)
        except AnalysisException as error:
            if error.getCondition() == "UNSUPPORTED_INSERT.MULTI_PATH":
                raise PermissionError(
                    "SQL cannot write to a published table; store a query's result in it"
                ) from None
            raise
        finally:
            self.spark.catalog.setCurrentDatabase(previous_schema)
        return result

    def _execute(self, statement: str) -> DataFrame:
        if _NON_DDL_STATEMENT.match(statement):
            return self.spark.sql(statement)
        untracked_schemas = set(
            catalog.list_schemas(self.spark, SESSION_CATALOG)
        ) - set(self.schemas())
        try:
            return self.spark.sql(statement)
        finally:
            self._note(
                set(catalog.list_schemas(self.spark, SESSION_CATALOG))
                - untracked_schemas,
                statement.lower(),
            )

    def _note(self, schemas: set[str], statement: str) -> None:
        """Persist a statement's DDL changes in ``schemas``. It can only have altered the objects it names."""
        published_tables = set(map(self._warehouse.sql_name, self._warehouse.tables()))
        names = sorted(schemas) + [
            f"{schema}.{table}"
            for schema in schemas
            for table in catalog.list_tables(self.spark, SESSION_CATALOG, schema)
            if quote_identifier(schema, table) not in published_tables
        ]
        changes = dict.fromkeys(self._definitions.keys() - names)
        for name in names:
            if name not in self._definitions or name.rpartition(".")[2] in statement:
                if (definition := self._described(name)) != self._definitions.get(name):
                    changes[name] = definition
        if changes:
            files = self._warehouse.files
            location = f"{self._folder}/{len(files.names(self._folder)):010d}-{uuid4().hex}.json"
            files.create_text(location, json.dumps(changes), contested=False)
            self._apply(changes)

    def _apply(self, changes: dict[str, dict | None]) -> None:
        unchanged = {
            name: definition
            for name, definition in self._definitions.items()
            if name not in changes
        }
        self._definitions = unchanged | {
            name: definition for name, definition in changes.items() if definition
        }

    def _described(self, name: str) -> dict:
        sql_name = quote_identifier(*name.split("."))
        if "." not in name:
            return {
                "kind": "SCHEMA",
                "location": self.spark.catalog.getDatabase(sql_name).locationUri,
            }
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {sql_name}").collect()
        }
        statement = self.spark.sql(f"SHOW CREATE TABLE {sql_name}").first()[0]
        if details["Type"] == "VIEW":
            default_schema = details["View Catalog and Namespace"].rpartition(".")[2]
            return {
                "kind": "VIEW",
                "default_schema": default_schema,
                "statement": statement,
            }
        return {
            "kind": details["Type"],
            "location": details["Location"],
            "statement": statement,
        }

    def _restore(self) -> None:
        by_kind = {"SCHEMA": {}, "EXTERNAL": {}, "MANAGED": {}, "VIEW": {}}
        for name, definition in self._definitions.items():
            by_kind[definition["kind"]][name] = definition
        for name, definition in by_kind["SCHEMA"].items():
            catalog.create_schema(self.spark, name, definition["location"])
        self._warehouse.attach()
        for name, definition in (by_kind["EXTERNAL"] | by_kind["MANAGED"]).items():
            if not self.spark.catalog.tableExists(name):
                self._restore_table(name, definition)
        views = {
            name: view
            for name, view in by_kind["VIEW"].items()
            if not self.spark.catalog.tableExists(name)
        }
        self._restore_views(views)

    def _restore_table(self, name: str, definition: dict) -> None:
        schema = name.partition(".")[0]
        sql_name = quote_identifier(*name.split("."))
        if definition["kind"] == "EXTERNAL":
            self.spark.sql(definition["statement"])
        else:
            # A managed table can only be created in an empty location, so create it there and repoint it at its data.
            original_location = self._described(schema)["location"]
            empty_location = f"{self._folder}/_vacant"
            self.spark.sql(
                f"ALTER SCHEMA {quote_identifier(schema)} SET LOCATION {quote_literal(empty_location)}"
            )
            try:
                self.spark.sql(definition["statement"])
            finally:
                self.spark.sql(
                    f"ALTER SCHEMA {quote_identifier(schema)} SET LOCATION {quote_literal(original_location)}"
                )
            self.spark.sql(
                f"ALTER TABLE {sql_name} SET LOCATION {quote_literal(definition['location'])}"
            )
        if "\nPARTITIONED BY" in definition["statement"]:
            self.spark.catalog.recoverPartitions(sql_name)

    def _restore_views(self, views: dict[str, dict]) -> None:
        """Recreate views, retrying failures because views may depend on each other.

        A view whose tables are missing is skipped in this session and retried in the next.
        """
        failed = {}
        for name, view in views.items():
            try:
                catalog.run_sql(self.spark, view["statement"], view["default_schema"])
            except AnalysisException:
                failed[name] = view
        if len(failed) < len(views):
            self._restore_views(failed)
        else:
            self._apply(dict.fromkeys(failed))
