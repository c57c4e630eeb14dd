"""Small hand-built inputs with known answers.

The shops, shoppers and invoices below are made up for the tests.  They
cover padded and unpadded dates, a malformed date, an exact re-delivery,
white space (tab, no-break space) around tokens, empty tokens, a repeated
product, unknown and lower-case product ids, a null list, an unregistered
customer, a shopper registered twice and a null payment method.
"""

from __future__ import annotations

import datetime as dt

from tillwise.sources.tables import CATALOG_SCHEMA, FEED_SCHEMA, REGISTER_SCHEMA, RawTables


def ts(day: int, month: int = 9) -> dt.datetime:
    return dt.datetime(2024, month, day, 12, 0, 0, 123456)


CATALOG = [("P1", "Books", 10.00), ("P2", "Toys", 20.00), ("P3", "Books", 5.50)]

REGISTER = [
    ("C1", "Female", 18),
    ("C2", "Male", 60),
    ("C2", "Male", 60),      # exact copy
    ("C3", "Female", 101),   # implausible age: no band
    ("C4", "Male", 31),
    ("C4", "Male", 30),      # registered twice: the smaller age wins
]

FEED = [
    ("I1", "C1", "P1, P2", "05/08/2024", "North", "Cash", ts(5, 8)),
    ("I2", "C1", "P1,P1,P3", "6/8/2024", "South", "Cash", ts(6, 8)),
    ("I2", "C1", "P1,P1,P3", "6/8/2024", "South", "Cash", ts(6, 8)),   # re-delivered copy
    ("I3", "C2", "P2,P9", "31/08/2024", "South", "Credit Card", ts(31, 8)),
    ("I4", "C2", "P3,P2", "01/09/2024", "North", "Credit Card", ts(1)),
    ("I5", "C3", None, "02/09/2024", "North", "Cash", ts(2)),
    ("I6", "C9", "P1", "02/09/2024", "South", None, ts(2)),
    ("I7", "C1", "P1", "31/02/2024", "North", "Cash", ts(3)),         # not a real date
    ("I8", "C4", " P2\t,,p1 ,", "3/9/2024", "North", "Mobile Payment", ts(3)),
]


def raw_tables(spark) -> RawTables:
    return RawTables(
        feed=spark.createDataFrame(FEED, FEED_SCHEMA),
        register=spark.createDataFrame(REGISTER, REGISTER_SCHEMA),
        catalog=spark.createDataFrame(CATALOG, CATALOG_SCHEMA),
    )
