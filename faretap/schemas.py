"""Column lists and schemas of the inputs and the published reports."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns shared by both tap tables, in table order.  Bus taps carry the fleet
# id and body number in positions 3 and 4, shelter taps the shelter and gate.
TAP_HEAD = ["uuid", "waktu_transaksi"]
BUS_OWN = ["armada_id_var", "no_body_var"]
SHELTER_OWN = ["shelter_name_var", "terminal_name_var"]
TAP_TAIL = [
    "card_number_var",
    "card_type_var",
    "balance_before_int",
    "fare_int",
    "balance_after_int",
    "transcode_txt",
    "gate_in_boo",
    "p_latitude_flo",
    "p_longitude_flo",
    "status_var",
    "free_service_boo",
    "insert_on_dtm",
]
BUS_COLUMNS = TAP_HEAD + BUS_OWN + TAP_TAIL
SHELTER_COLUMNS = TAP_HEAD + SHELTER_OWN + TAP_TAIL

# Declared types of typed taps (after flag coercion).
TAP_TYPES = {
    "uuid": T.StringType(),
    "waktu_transaksi": T.TimestampNTZType(),
    "armada_id_var": T.StringType(),
    "no_body_var": T.StringType(),
    "shelter_name_var": T.StringType(),
    "terminal_name_var": T.StringType(),
    "card_number_var": T.StringType(),
    "card_type_var": T.StringType(),
    "balance_before_int": T.LongType(),
    "fare_int": T.LongType(),
    "balance_after_int": T.LongType(),
    "transcode_txt": T.StringType(),
    "gate_in_boo": T.BooleanType(),
    "p_latitude_flo": T.DoubleType(),
    "p_longitude_flo": T.DoubleType(),
    "status_var": T.StringType(),
    "free_service_boo": T.BooleanType(),
    "insert_on_dtm": T.TimestampNTZType(),
}

FLAG_COLUMNS = ["gate_in_boo", "free_service_boo"]
TIME_COLUMNS = ["waktu_transaksi", "insert_on_dtm"]
MONEY_COLUMNS = ["balance_before_int", "fare_int", "balance_after_int"]

# Union of both tap layouts, used where both sources are stacked.
ALL_TAP_COLUMNS = TAP_HEAD + BUS_OWN + SHELTER_OWN + TAP_TAIL

ASSIGNMENT_COLUMNS = ["tanggal_realisasi", "bus_body_no", "rute_realisasi"]
ROUTE_COLUMNS = ["route_code", "route_name"]
CORRIDOR_COLUMNS = ["shelter_name_var", "corridor_code", "corridor_name"]

# Report layouts; also the CSV column order.
CARD_TYPE_REPORT = T.StructType(
    [
        T.StructField("tanggal", T.DateType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("gate_in_boo", T.BooleanType()),
        T.StructField("jumlah_pelanggan", T.LongType()),
        T.StructField("total_amount", T.LongType()),
    ]
)
ROUTE_REPORT = T.StructType(
    [
        T.StructField("tanggal", T.DateType()),
        T.StructField("route_code", T.StringType()),
        T.StructField("route_name", T.StringType()),
        T.StructField("gate_in_boo", T.BooleanType()),
        T.StructField("jumlah_pelanggan", T.LongType()),
        T.StructField("total_amount", T.LongType()),
    ]
)
FARE_REPORT = T.StructType(
    [
        T.StructField("tanggal", T.DateType()),
        T.StructField("tarif", T.LongType()),
        T.StructField("gate_in_boo", T.BooleanType()),
        T.StructField("jumlah_pelanggan", T.LongType()),
        T.StructField("total_amount", T.LongType()),
    ]
)

REPORT_KEYS = {
    "by_card_type": ["tanggal", "card_type", "gate_in_boo"],
    "by_route": ["tanggal", "route_code", "route_name", "gate_in_boo"],
    "by_tarif": ["tanggal", "tarif", "gate_in_boo"],
}

# Stacked layout of the three reports.
STACKED_REPORT_COLUMNS = [
    "report",
    "tanggal",
    "card_type",
    "route_code",
    "route_name",
    "tarif",
    "gate_in_boo",
    "jumlah_pelanggan",
    "total_amount",
]

# Stored report tables narrow some columns; text columns have length limits.
STORED_INT_COLUMNS = ["jumlah_pelanggan", "tarif"]
STORED_TEXT_LIMITS = {"card_type": 50, "route_code": 50, "route_name": 255}
