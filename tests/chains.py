"""Small synthetic retail chain datasets for tests, each mapping table names to rows."""

import random
from datetime import date, timedelta

TODAY = date(2025, 1, 20)

# Names that exercise CSV and XML escaping. The control characters are intentional.
EDGE_CASE_NAMES = [
    "Plain",
    "Quay - North Gate",
    ' Padded, "quoted" ',
    "Bread & <Butter> ]]> </node>",
    "港町 Café 🙂",
    "Line\nbreak\r\nand\ttab",
    "Bell\x07 and nul\x00",
    "Back\\slash's",
    "Plain",
    "   ",
    "",
    None,
]


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def make_gap_tables(
    units_by_item: dict[tuple[int, int], int],
) -> dict[str, list[tuple]]:
    """Build tables for items selling 2 a day, with the given units above 21 days of cover or, if negative, below 7."""
    return dict(
        sales_history=[(TODAY, *item, 2, None, None) for item in units_by_item],
        inventory=[
            (*item, units + (42 if units > 0 else 14), None)
            for item, units in units_by_item.items()
        ],
    )


def make_four_store_chain() -> dict[str, list[tuple]]:
    """Build a four-store dataset with a transport cost of 100 per unit per km.

    Stores 1 and 2 have 20 and 15 excess units; stores 3 and 4 have shortages of 12, 8 and 10 units.
    """
    distances = {(1, 2): 10, (1, 3): 25, (1, 4): 15, (2, 3): 20, (2, 4): 30, (3, 4): 12}
    distances |= {(target, source): km for (source, target), km in distances.items()}
    stock = {
        (1, 5): 42 + 20,
        (2, 6): 42 + 15,
        (3, 5): 14 - 12,
        (4, 5): 14 - 8,
        (4, 6): 14 - 10,
        (2, 5): 20,
    }
    return dict(
        stores=[
            (store, f'Store "{store}", Łódź', "Harbour", 10 + store / 10, 20.0)
            for store in range(1, 5)
        ],
        products=[
            (5, "Kettle", "Home Goods", 30.0, 20.0),
            (6, "Soap", "Beauty", 3.0, 2.0),
        ],
        sales_history=[
            (days_ago(days), *item, 2, 8.0, 5.0) for item in stock for days in range(3)
        ],
        inventory=[(*item, units, TODAY) for item, units in stock.items()],
        store_distances=[(*route, float(km)) for route, km in distances.items()],
        transport_costs=[(*route, 100.0 * km) for route, km in distances.items()],
    )


def make_edge_case_chain() -> dict[str, list[tuple]]:
    """Build a dataset with nulls wherever allowed, duplicates, returns, ties, unknown IDs and missing matrix cells."""
    rng = random.Random(7)
    stores, products = range(1, 15), range(101, 111)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def make_matrix(values, missing_store):
        routes = [
            (a, b)
            for a in stores
            for b in stores
            if missing_store not in (a, b) and rng.random() < 0.93
        ]
        return [(*route, maybe_null(rng.choice(values))) for route in routes] + [
            (1, 99, 5.0)
        ]

    sales = [
        (
            maybe_null(days_ago(rng.randrange(220))),
            store,
            product,
            maybe_null(rng.randint(-1, 6)),
            maybe_null(7.5 * store),
            1.0,
        )
        for store in stores
        for product in products
        for _ in range(rng.choice([0, 1, 3, 12, 25]))
    ]
    sales += sales[::9]
    sales += [(TODAY, 1, 201, quantity, None, None) for quantity in (4, -4) * 6]
    sales += [
        (None, 2, 201, None, None, None),
        (TODAY, 3, 201, -2, 1.0, 1.0),
        (TODAY, 4, 202, 400, 9.0, 9.0),
    ]
    stock_levels = [-3, 0, 1, 4, 9, 14, 21, 42, 63, 90, 150]
    inventory = [
        (
            store,
            product,
            maybe_null(rng.choice(stock_levels)),
            maybe_null(days_ago(rng.randrange(4))),
        )
        for store in stores
        for product in (*products, 201)
        if rng.random() < 0.9
    ] + [(1, 203, 10**7, TODAY), (2, 204, -5, None)]
    drafts = [
        (
            3 * index,
            rng.choice([1, 1, 1, 4, 4, 6, 9]),
            rng.choice(stores),
            rng.choice(stores),
            rng.choice([*products, 999]),
            rng.choice([-2, 0, 1, 3, 3, 8, 50]),
            maybe_null(rng.choice([0.0, 12.5, 300.0])),
            maybe_null(rng.choice([-20.0, 0.0, 1500.0, 1500.0, 1234567.25])),
        )
        for index in rng.sample(range(900), 900)
    ] + [(5000, 12, 3, 3, 101, 0, None, -1000.0)]
    counts = [
        (
            count_id,
            rng.choice(stores),
            rng.choice([*products, 777]),
            maybe_null(rng.choice(stock_levels)),
            days_ago(count_id % 5),
        )
        for count_id in rng.sample(range(300), 300)
    ]
    campaigns = [
        (
            days_ago(rng.randrange(-20, 60)),
            rng.randint(1, 4),
            rng.choice(products),
            maybe_null(1.0),
            maybe_null(discount),
        )
        for discount in (0.0, 0.1, 0.2, 0.5) * 150
    ]
    cities = ["Harbour", "harbour", "Harbour ", "Upland", None]
    categories = ["Electronics", "Clothing", "Beauty", "Home Goods", "beauty", None]
    return dict(
        stores=[
            (
                store,
                name,
                cities[store % 5],
                maybe_null(-30.0 - store % 6 * 1.1),
                120.0 + store % 2 / 8,
            )
            for store, name in zip(stores, EDGE_CASE_NAMES)
        ],
        products=[
            (
                product,
                name,
                categories[product % 6],
                maybe_null(12.5),
                maybe_null(product / 4),
            )
            for product, name in zip(products[:-1], EDGE_CASE_NAMES[3:])
        ],
        sales_history=sales,
        inventory=inventory,
        stock_counts=counts + counts[:40],
        store_distances=make_matrix(
            [0.0, 40.0, 40.0, 75.5, 500.0, 900.0], missing_store=5
        ),
        transport_costs=make_matrix(
            [-1.0, 0.0, 800.0, 950.5, 1200.0, 4000.0, 9000.0], missing_store=6
        ),
        draft_transfers=drafts,
        demand_regressors=campaigns + campaigns[:30],
        holidays=[
            (days_ago(3), "Lanterns"),
            (days_ago(3), "Lanterns"),
            (days_ago(3), "Éclat"),
            (days_ago(-2), "Oars"),
        ],
        demand_factors=[
            ("Harbour", "Electronics", 0.7),
            ("Upland", "Beauty", 1.6),
            ("Upland", "Clothing", None),
        ],
    )
