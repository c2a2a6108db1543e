"""The three feeds and their declared schemas. All times are epoch milliseconds."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Feed:
    """A feed's name, schema (column names and SQL types) and event-time column.

    ``may_grow`` allows schema evolution: the trusted table can include keys that are not declared here.
    """

    name: str
    fields: tuple[tuple[str, str], ...]
    time_column: str
    may_grow: bool = True

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {sql_type}" for name, sql_type in self.fields)

    @property
    def landing_table(self) -> str:
        return f"{self.name}_landing"

    @property
    def landing_folder(self) -> str:
        return f"{self.name}/landing"

    def with_field(self, name: str, sql_type: str) -> Feed:
        """Return a copy of the feed with an extra declared column, for a key added upstream."""
        return replace(self, fields=(*self.fields, (name, sql_type)))


CUSTOMER = Feed(
    "customer",
    (
        ("customername", "string"),
        ("email", "string"),
        ("phone", "string"),
        ("birthday", "string"),
        ("serialnumber", "string"),
        ("registrationdate", "bigint"),
        ("lastupdatedate", "bigint"),
        ("sharewithresearchasofdate", "bigint"),
        ("sharewithpublicasofdate", "bigint"),
        ("sharewithfriendsasofdate", "bigint"),
    ),
    time_column="lastupdatedate",
)

ACCELEROMETER = Feed(
    "accelerometer",
    (
        ("user", "string"),
        ("timestamp", "bigint"),
        ("x", "float"),
        ("y", "float"),
        ("z", "float"),
    ),
    time_column="timestamp",
    may_grow=False,
)

STEP_TRAINER = Feed(
    "step_trainer",
    (
        ("sensorreadingtime", "bigint"),
        ("serialnumber", "string"),
        ("distancefromobject", "int"),
    ),
    time_column="sensorreadingtime",
)

FEEDS = (CUSTOMER, ACCELEROMETER, STEP_TRAINER)
