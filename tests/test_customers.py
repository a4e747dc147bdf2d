"""Customer identity components against a union-find, address parsing and
contact cleanup on made-up customers."""

import re

from mostrador.plans import customers as cust
from mostrador.schemas import TABLES


def customers_df(spark, rows):
    return spark.createDataFrame(rows, TABLES["customers"].schema)


def union_find_components(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for cid, _, email, phone, _ in rows:
        find(cid)
        keys = []
        if email is not None and email.strip().lower():
            keys.append("e:" + email.strip().lower())
        digits = re.sub(r"[^0-9]", "", phone or "")
        if len(digits) >= 9:
            keys.append("p:" + digits[-9:])
        for k in keys:
            if k in owner:
                union(cid, owner[k])
            else:
                owner[k] = cid
    comp = {c: find(c) for c in parent}
    sizes = {}
    for c, r in comp.items():
        sizes[r] = sizes.get(r, 0) + 1
    return {c: (r, sizes[r]) for c, r in comp.items()}


def test_identity_components_match_union_find(spark):
    # Made-up contact data: a chain 1-2-3 through email then phone, 4 alone,
    # 5 and 6 sharing a phone written two ways, 7 repeated with two emails.
    rows = [
        (1, "A", "x@mail.com", None, None),
        (2, "B", " X@MAIL.COM ", "+54 9 11 5555-1234", None),
        (3, "C", None, "1155551234", None),
        (4, "D", "", "123", None),
        (5, "E", None, "(341) 555-9876", None),
        (6, "F", "f@mail.com", "3415559876", None),
        (7, "G", "g1@mail.com", None, None),
        (7, "G", "g2@mail.com", None, None),
        (8, "H", "g2@mail.com", None, None),
    ]
    got = {
        r["customer_id"]: (r["component_id"], r["component_size"])
        for r in cust.customer_identity_components(customers_df(spark, rows)).collect()
    }
    assert got == union_find_components(rows)


def test_parsed_locations(spark):
    # Made-up addresses with case, spacing and a delivery note.
    rows = [
        (1, "A", None, None, "Calle 1 100, Villa  Serrana, Sierras"),
        (2, "B", None, None, "calle 2 200, villa serrana"),
        (3, "C", None, None, "Av. 3 300, Puerto Ancho - tocar timbre"),
        (4, "D", None, None, "Sin ciudad 10"),
        (5, "E", None, None, None),
        (6, "F", None, None, "Calle 6 600, Puerto Ancho, Litoral (fondo)"),
    ]
    dim, mapping = cust.dim_location_parsed(customers_df(spark, rows))
    locs = {r["location_id"]: (r["city"], r["region"], r["country"]) for r in dim.collect()}
    assert locs == {
        0: ("Desconocida", "Desconocida", "Argentina"),
        1: ("Puerto Ancho", "Litoral", "Argentina"),
        2: ("Villa Serrana", "Sierras", "Argentina"),
    }
    m = {r["customer_id"]: r["location_id"] for r in mapping.collect()}
    assert m == {1: 2, 2: 2, 3: 1, 4: 0, 5: 0, 6: 1}


def test_contact_cleanup_is_idempotent(spark):
    # Made-up contacts, with a decomposed accent in the address.
    rows = [
        (1, "A", "  Ana@Mail.COM ", "+54 9 (11) 5555-1234", "Calle  México   10 "),
        (2, "B", "bad@mail", "123", None),
        (3, "C", "two@@mail.com", None, "Av. Uno 1"),
    ]
    once = cust.customer_contact_cleanup(customers_df(spark, rows))
    got = {r["customer_id"]: (r["email_clean"], r["phone_digits"], r["address_clean"]) for r in once.collect()}
    assert got == {
        1: ("ana@mail.com", "5491155551234", "Calle México 10"),
        2: (None, None, None),
        3: (None, None, "Av. Uno 1"),
    }
    again = once.selectExpr("customer_id", "'x' as name", "email_clean as email", "phone_digits as phone", "address_clean as address")
    twice = {r["customer_id"]: (r["email_clean"], r["phone_digits"], r["address_clean"]) for r in cust.customer_contact_cleanup(again).collect()}
    assert twice == got
