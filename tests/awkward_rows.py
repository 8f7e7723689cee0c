"""Edge-case rows for the source tables. All people, orders and extract lines are synthetic."""

from datetime import date, datetime

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

_CUSTOMERS = [
    {},
    {"cst_id": 1},
    {"cst_id": 1, "cst_key": "t1 "},
    (2, "T2", " Ann\t", "Weiß ", " s", "f ", date(2020, 1, 1)),
    (2, "T2", "Ann", "Weiß", "M", "x", date(2020, 1, 1)),
    (2, "T2", "Zoe", "Older", "M", "M", None),
    (3, "t2", "ANN", "WEISS", None, "", date(2021, 1, 1)),
    (4, "T4", "ann", "weiss", "S", "M", date(2021, 1, 1)),
    (4, "T4", "ann", "weiss", "S", "M", date(2021, 1, 1)),
    (-5, "", "   ", "🌲", "S", "F", date(1, 1, 1)),
    (2**62, "T6", "ｚ", "\xa0", "S", "F", date(9999, 12, 31)),
]

_PRODUCTS = [
    {},
    {},
    {"prd_id": 1, "prd_start_dt": datetime(2020, 1, 1)},
    (2, "KA", "Short key", -5, "m", None, None),
    (3, "KA-TE-TWICE", "Twice", 100, " t", None, None),
    (3, "KA-TE-TWICE", "Twice", 100, " t", None, None),
    (
        4,
        "KA-TE-TWICE",
        "Twice",
        500,
        "R",
        datetime(2022, 3, 1, 8),
        datetime(2022, 3, 1, 7),
    ),
    (5, "KA-TE-TWICE", " Twice", None, "R", datetime(2022, 3, 1, 9), None),
    (5, "KA-TE-TWICE", " Twice", None, "R", datetime(2022, 3, 1, 9), None),
    (6, "nv-sx-twice ", None, 1000, "S", datetime(2022, 3, 1), None),
    (7, "ZZ-ZZ-DEAR", "Dear", INT_MAX, "?", datetime(1500, 1, 1), None),
]

_SALES = [
    {},
    {},
    ("", "", -5, 20240229, 20240229, 20240228, 5, 1, 5),
    ("X1", "twice ", 2, 20220301, 20220228, 20220302, 50, 2, -10),
    ("X1", "twice ", 2, 20220301, 20220228, 20220302, 50, 2, -10),
    ("X1", "TWICE", 3, 20220228, 20230229, 20231301, -7, 2, None),
    ("x1", "DEAR", 2**62, 19991231, 20000101, 0, 1, INT_MAX, 1000),
    ("X1 ", "DEAR", 1, 20300101, 10000101, 99991231, INT_MIN, -1, INT_MIN),
    ("X2", "UNKNOWN", 4, -20240101, 100000000, 9999999, 20, 0, None),
    ("X2", None, 404, 20240100, INT_MAX, INT_MIN, None, 3, 0),
    (None, "TWICE", 1, 20240131, None, None, None, None, None),
]


def _with_delivery_no(delivery_no, rows):
    return [
        (
            {**row, "delivery_no": delivery_no}
            if isinstance(row, dict)
            else (*row, delivery_no)
        )
        for row in rows
    ]


_CAPTURED_LINES = [
    ("unknown_feed", "a,b"),
    ("erp_loc_a101", "\r"),
    ("erp_loc_a101", "\r\r"),
    ("erp_loc_a101", " "),
    ("erp_loc_a101", ","),
    ("erp_loc_a101", "a\rb," + "🌲" * 50 + "\r"),
    ("erp_loc_a101", "a," + "🌲" * 51),
    ("erp_cust_az12", "a,2023-02-29," + "x" * 51),
    ("erp_cust_az12", "a,2024-2-29,M"),
    ("erp_cust_az12", "a,2024-02-29 00:00:00,M"),
    ("erp_cust_az12", "a,0000-01-01,M"),
    ("crm_prd_info", "1,k,n,-0,M,2024-02-29 23:59:59,2024-02-29"),
    ("crm_prd_info", "1,k,n,1,M,2024-02-29 24:00:00,"),
    ("crm_prd_info", "1,k,n,+1,M,,"),
    ("crm_prd_info", "1,k,n, 1,M,,"),
    ("crm_prd_info", "1,k,n,١,M,,"),
    ("crm_prd_info", "1,k,n,2147483648,M,,"),
    ("crm_prd_info", "-9223372036854775808,k,n,000000000000000000001,M,,"),
    ("crm_prd_info", "9223372036854775808,k,n,1,M,,"),
]

EDGE_CASE_ROWS = {
    "crm_cust_info": _CUSTOMERS,
    "crm_prd_info": _PRODUCTS,
    "crm_sales_details": _SALES,
    "erp_cust_az12": [
        {},
        ("nasT1", date(2014, 2, 1), " male"),
        ("T1", date(2014, 2, 2), "F"),
        ("NAST2 ", date(1980, 5, 6), "M"),
        ("T4", date(1980, 5, 6), "Female"),
        ("NASNAST4", date(1923, 12, 31), None),
        ("NAS", date(1924, 1, 1), "\tF"),
        ("NOBODY", None, ""),
    ],
    "erp_loc_a101": [
        {},
        ("T-2", " de"),
        ("T--2", " de"),
        ("t-1", "  "),
        ("-", "Peru\t"),
    ],
    "erp_px_cat_g1v2": [{}, ("KA", "", None, None)],
    "crm_cust_delta": _with_delivery_no(-1, _CUSTOMERS)
    + _with_delivery_no(9, _CUSTOMERS[3:6]),
    "crm_prd_delta": _with_delivery_no(0, _PRODUCTS[:6])
    + _with_delivery_no(
        9, [(5, "FW-HK-MOVED", "Moved", 1, "M", datetime(2019, 1, 1), None)]
    ),
    "crm_sales_delta": _with_delivery_no(0, _SALES)
    + _with_delivery_no(9, [("x1", "DEAR", 1, 20000101, None, None, 3, 1, 3), {}]),
    "extract_lines": [
        (-index, feed, f"awkward/{feed}.csv", index + 1, text)
        for index, (feed, text) in enumerate(_CAPTURED_LINES, start=1)
    ],
}
