"""Test tables with one row per data quality issue. All data, even malformed lines, is synthetic."""

from tests.records import (
    NAN,
    PARTIES,
    block,
    make_landed_lines,
    make_line,
    make_order,
    make_product,
    update,
    make_withdrawal,
)

_TEXTS = (
    None,
    "",
    "   ",
    " home ",
    "HOME",
    "\tHome",
    "Home\u00a0",
    "straße",
    'a, "b"\\',
    "чай",
)
_PRICES = (
    *("1.005", "-0.125", "+5.", ".5", " 1.2e2 "),
    *(None, "", " ", "12,50", "$3", "1d", "Infinity"),
)
_STOCK_VALUES = (
    None,
    "",
    "3",
    "2.7",
    "-2.7",
    "007",
    "2.0",
    "10+",
    "NaN",
    "2147483647.9",
    "2147483648",
)
_AVAILABILITY_CODES = (
    None,
    "",
    "pre_order",
    "In Stock",
    " in_stock",
    "in  stock",
    "retired",
)
_DATES = (
    *(
        None,
        "",
        "pending",
        "2023",
        "2023-02-30",
        "0000-00-00",
        "17/05/2022",
        "2023-03-110",
    ),
    *(
        " 2023-3-9",
        "2023-03-12T23:45:10",
        "2024-02-29 later",
        "2024-06-30",
        "2024-10-01",
    ),
)
_MEASURES = [name for name, value in block(0).items() if isinstance(value, float)]


def _variants(**values_by_column: tuple) -> list[dict]:
    return [
        {column: value}
        for column, values in values_by_column.items()
        for value in values
    ]


_PRODUCT_EDGE_CASES = [
    *_variants(name=_TEXTS, brand=_TEXTS, category=_TEXTS),
    *_variants(price=_PRICES, stock=_STOCK_VALUES, availability=_AVAILABILITY_CODES),
    {"category": "toys", "price": "NaN"},
    {"category": "toys", "price": "1.005", "stock": "3"},
    {"category": "unpriced", "price": "n/a", "stock": "many"},
]
_ORDER_EDGE_CASES = _variants(o_custkey=(1, 2, 3, 4, None), o_orderdate=_DATES)
_LINE_EDGE_CASES = _variants(
    l_suppkey=(2, 3, 4, None),
    l_partkey=(21, 23, 999, None),
    l_quantity=(None, NAN, 0.0, -1.5),
    l_shipmode=(None, "air"),
    l_linestatus=("o", None),
    l_commitdate=_DATES,
    l_receiptdate=_DATES,
)
_BLOCK_EDGE_CASES = [
    *_variants(**dict.fromkeys(_MEASURES, (None, NAN, 0.0, -5.0))),
    *_variants(
        ocean_proximity=(None, "", " ", "interior", "BAYSIDE", "BAYSIDE"),
        housing_median_age=(15.0, 35.0),
        median_income=(3.0, 5.0, 7.0),
        median_house_value=(100_000.0, 150_000.0, 200_000.0, 300_000.0, 400_000.0),
        latitude=(34.01, 34.0899, 34.09, 95.0),
    ),
    {"median_house_value": None, "ocean_proximity": "RECLAIMED", "latitude": 34.15},
]

_LINEITEM_TEMPLATE = (
    '{}|1|{}|1|{}|10.5|0|.1|N|F|2023-03-02|2023-03-11|{}|NONE|AIR| a "note" |'
)
_ORDER_TEMPLATE = "{}|{}|F|12.5|{}|1-URGENT|Clerk|0||"
_HOUSING_HEADER = ",".join(reversed([*_MEASURES, "Ocean_Proximity"]))

_LANDED_LINES = [
    *make_landed_lines(
        "drop-1/lineitem.tbl",
        *[_LINEITEM_TEMPLATE.format(1, 1, 2, "2023-03-14")] * 2,
        _LINEITEM_TEMPLATE.format(" +1 ", 2, "1.5e1", "2023-3-11 00:00:00"),
        _LINEITEM_TEMPLATE.format(2, 1, "NaN", "2023-03-14"),
        _LINEITEM_TEMPLATE.format(2, 1, "2x", "2023-02-30"),
        _LINEITEM_TEMPLATE.format(2, 2, 3, "2023-03-10").replace("10.5", "ten"),
        _LINEITEM_TEMPLATE.format("9223372036854775808", "", "1", ""),
        _LINEITEM_TEMPLATE.format(2, 1, 4, "2023-03-14").removesuffix("|"),
        _LINEITEM_TEMPLATE.format(2, 1, 4, "2023-03-14") + "extra|",
        *("", "   ", "\t", "3|4", "|" * 16),
    ),
    *make_landed_lines(
        "drop-1/orders.tbl",
        _ORDER_TEMPLATE.format(1, 1, "2023-03-01"),
        _ORDER_TEMPLATE.format(2, 1, "soon"),
    ),
    *make_landed_lines(
        "drop-2/orders.tbl",
        _ORDER_TEMPLATE.format(1, 2, "2023-03-03"),
        _ORDER_TEMPLATE.format(2, 1, "2023-03-01"),
        "2|1|F",
    ),
    *make_landed_lines(
        "drop-1/supplier.tbl",
        "1|S|A|7|P|1.0|c|",
        "1|S|A|8|P|x|c|",
        "2|S|A|7|P|||",
        "2|S|A|9",
    ),
    *make_landed_lines(
        "drop-2/customer.tbl",
        *["1|C|A|7|P|-3|AUTO|c|"] * 2,
        "2|C|A|8|P|0|||",
        "3|C|A|z|||||",
    ),
    *make_landed_lines(
        "drop-2/nation.tbl", "7|NORTHLAND|0||", "8|SOUTHLAND|1.5||", "9|WESTLAND"
    ),
    *make_landed_lines(
        "drop-1/products.csv",
        *['Price,"NAME",note,name,Stock'] * 2,
        '1.5,"Mug, ""tall""",x,second, 3',
        ',"",back\\slash,,2147483648',
        *(
            '1,"open,x,y,2',
            '1,mid"quote,x,y,2',
            '1,"a" ,x,y,2',
            "1,short",
            "1,a,b,c,d,e",
            " ",
        ),
    ),
    *make_landed_lines("drop-2/products.csv", 'name,"brand', "Mug,Acme"),
    *make_landed_lines("drop-3/products.csv", "Mug,Acme", first_line_no=2),
    *make_landed_lines("drop-4/products.csv", "name"),
    *make_landed_lines("drop-5/products.csv", "", "Mug"),
    *make_landed_lines(
        "drop-6/products.csv",
        'EAN,Name,brand,category,price,stock,availability,,NAME," price"',
        '007,Mug,acme,home,2.5,4,in_stock,,"a ""b""", 9',
        "cut,short",
    ),
    *make_landed_lines(
        "drop-1/housing.csv",
        _HOUSING_HEADER,
        '" BAYSIDE",1e5,4,200,600,250,1000,20,34,-118',
        'INTERIOR,NaN,"4.5",,600,250,1000,20,+34.,-118',
        "INTERIOR,high,4,200,600,250,1000,20,34,-118",
        "INTERIOR,high,4",
    ),
    *make_landed_lines("drop-1/readme.txt", "not a feed"),
]

EDGE_CASE_TABLES = {
    **PARTIES,
    "products": [
        make_product(product_id, **overrides)
        for product_id, overrides in enumerate(_PRODUCT_EDGE_CASES, start=1)
    ],
    "product_updates": [
        *[update(1, 1, day=5, price="9.99")] * 2,
        update(2, 1, day=2, price="NaN"),
        make_withdrawal(3, 2, day=5),
        update(4, 3, day=5, category=" garden"),
        update(5, 3, day=5, category=None, stock=None),
        make_withdrawal(6, 4, day=1),
        make_withdrawal(7, 500, day=1),
        update(8, 4, day=2),
        update(9, 2, day=4),
        update(10, 501, day=3, category="  "),
    ],
    "order_headers": [
        *[
            make_order(order_key, **overrides)
            for order_key, overrides in enumerate(_ORDER_EDGE_CASES, start=1)
        ],
        make_order(100),
        make_order(101),
    ],
    "order_lines": [
        *[
            make_line(order_key, 1, late=True)
            for order_key in range(len(_ORDER_EDGE_CASES) + 1)
        ],
        make_line(1, 2),
        *[
            make_line(100, line_number, **overrides)
            for line_number, overrides in enumerate(_LINE_EDGE_CASES)
        ]
        * 2,
        *[make_line(2, 2, l_linestatus="O", l_receiptdate=None, l_quantity=4.5)] * 3,
    ],
    "block_groups": [
        block(block_id, **overrides)
        for block_id, overrides in enumerate(_BLOCK_EDGE_CASES)
    ],
    "landed_lines": _LANDED_LINES,
}
