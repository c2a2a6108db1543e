"""A synthetic customer dataset small enough to verify its zone tables by hand."""

from __future__ import annotations

from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER
from stridelake.plans.tables import ZONE_TABLES
from stridelake.storage.lake import Lake
from tests.support import make_customer

# Ann has a duplicate row and shares a trainer with Bob, who withdraws consent. Cem has no accelerometer
# readings, and Dee never consents.
LANDING_ROWS = {
    CUSTOMER: [
        make_customer("ann", "shared", consent=0),
        make_customer("ann", "shared", consent=0),
        make_customer("bob", "shared", consent=99, updated=1),
        make_customer("bob", "shared", consent=None, updated=2),
        make_customer("cem", "idle"),
        make_customer("dee", "private", consent=None),
        make_customer(None, "shared"),
    ],
    ACCELEROMETER: [
        (user, ts, 0.0, 0.5, 1.0)
        for user, ts in [("ann", 1), ("bob", 1), ("bob", 2), ("dee", 1), (None, 1)]
    ],
    STEP_TRAINER: [
        (1, "shared", 100),
        (None, "shared", 100),
        (1, "idle", 100),
        (1, "private", 100),
    ],
}

# Expected row counts of the five zone tables before and after Bob's data is purged.
ROW_COUNTS_AFTER_BUILD = [5, 4, 2, 4, 6]
ROW_COUNTS_AFTER_PURGE = [4, 2, 1, 2, 2]


def count_zone_rows(lake: Lake) -> list[int]:
    return [lake.read(table).count() for table in ZONE_TABLES]
