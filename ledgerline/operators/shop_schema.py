"""The declared schema of the shop: columns, types, keys, references and limits of its 13 tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

AUDIT = ("created_by", "modified_by")
AUDIT_REFERENCES = tuple((c, "shop_users") for c in AUDIT)
AUDIT_TYPES = {"created_at": "timestamp_ntz", "created_by": "bigint", "modified_at": "timestamp_ntz", "modified_by": "bigint"}
MONEY = "decimal(38,2)"


@dataclass(frozen=True)
class TableSpec:
    """Columns with their types, key, required columns, references and limits of one table."""

    name: str
    key: str = "id"
    required: tuple[str, ...] = ()
    references: tuple[tuple[str, str], ...] = ()  # (column, parent table); the parent key is ``id``
    max_length: Mapping[str, int] = field(default_factory=dict)
    max_abs: Mapping[str, float] = field(default_factory=dict)  # |value| must stay below
    types: Mapping[str, str] = field(default_factory=dict)  # all columns, in order


def _texts(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


# The nine tables that are delivered as extracts.
SHOP_SPECS: tuple[TableSpec, ...] = (
    TableSpec(
        "shop_users",
        required=("id", "name"),
        max_length={"name": 255},
        types={"id": "bigint", "name": "string", "created_at": "timestamp_ntz", "modified_at": "timestamp_ntz"},
    ),
    TableSpec(
        "members",
        required=("id", "username", "password", "last_name", "mobile", "email", "birthday", *AUDIT),
        references=AUDIT_REFERENCES,
        max_length={"mobile": 8, "birthday": 8, "id": 255, "username": 255, "password": 255,
                    "first_name": 255, "last_name": 255, "email": 255},
        types=_texts("id", "username", "password", "first_name", "last_name", "mobile", "email", "birthday") | AUDIT_TYPES,
    ),
    TableSpec(
        "product_categories",
        required=("id", "name", *AUDIT),
        references=AUDIT_REFERENCES,
        max_length={"name": 255},
        types={"id": "bigint", "name": "string", "description": "string", **AUDIT_TYPES},
    ),
    TableSpec(
        "discounts",
        required=("id", "name", "discount_percent", "active", *AUDIT),
        references=AUDIT_REFERENCES,
        max_length={"name": 255},
        max_abs={"discount_percent": 10.0},
        types={"id": "bigint", "name": "string", "description": "string", "discount_percent": "decimal(3,2)", "active": "boolean", **AUDIT_TYPES},
    ),
    TableSpec(
        "products",
        required=("id", "name", "category_id", "inventory_id", "discount_id", *AUDIT),
        references=(("category_id", "product_categories"), ("discount_id", "discounts"), *AUDIT_REFERENCES),
        max_length={"name": 255, "sku": 8},
        types={"id": "bigint", "name": "string", "description": "string", "cost_usd": MONEY, "weight_kg": MONEY, "sku": "string",
               "category_id": "bigint", "inventory_id": "bigint", "discount_id": "bigint", **AUDIT_TYPES},
    ),
    TableSpec(
        "shop_orders",
        required=("id", "member_id", "total", *AUDIT),
        references=(("member_id", "members"), ("payment_id", "payments"), *AUDIT_REFERENCES),
        max_length={"member_id": 255},
        types={"id": "bigint", "member_id": "string", "total": MONEY, "payment_id": "bigint",
               "created_by": "bigint", "modified_at": "timestamp_ntz", "modified_by": "bigint"},
    ),
    TableSpec(
        "payments",
        required=("id", "order_id", "member_id", "amount", "provider", "status", *AUDIT),
        references=AUDIT_REFERENCES,
        max_length={"member_id": 255, "provider": 255, "status": 255},
        types={"id": "bigint", "order_id": "bigint", "member_id": "string", "amount": MONEY, "provider": "string", "status": "string", **AUDIT_TYPES},
    ),
    TableSpec(
        "order_lines",
        required=("id", "order_id", "product_id", "quantity", *AUDIT),
        references=(("order_id", "shop_orders"), ("product_id", "products"), *AUDIT_REFERENCES),
        types={"id": "bigint", "order_id": "bigint", "product_id": "bigint", "quantity": "int", **AUDIT_TYPES},
    ),
    TableSpec(
        "member_sessions",
        required=("id", "member_id", *AUDIT),
        references=(("member_id", "members"), *AUDIT_REFERENCES),
        max_length={"member_id": 255},
        types={"id": "bigint", "member_id": "string", "total": MONEY, **AUDIT_TYPES},
    ),
)

# Declared tables that are not among the extracts.
ACCOUNT_SPECS: tuple[TableSpec, ...] = (
    TableSpec(
        "product_inventory",
        required=("id", "quantity", *AUDIT),
        references=AUDIT_REFERENCES,
        types={"id": "bigint", "quantity": "int", **AUDIT_TYPES},
    ),
    TableSpec(
        "member_payment",
        required=("id", "member_id", *AUDIT),
        references=(("member_id", "members"), *AUDIT_REFERENCES),
        max_length=dict.fromkeys(("member_id", "payment_type", "provider", "account_no"), 255),
        types={"id": "bigint", **_texts("member_id", "payment_type", "provider", "account_no"), "expiry": "date", **AUDIT_TYPES},
    ),
    TableSpec(
        "member_address",
        required=("id", "member_id", *AUDIT),
        references=(("member_id", "members"), *AUDIT_REFERENCES),
        max_length=dict.fromkeys(("member_id", "address_line_1", "address_line_2", "city", "postal_code", "country"), 255) | {"mobile": 8},
        types={"id": "bigint", **_texts("member_id", "address_line_1", "address_line_2", "city", "postal_code", "country", "mobile"), **AUDIT_TYPES},
    ),
    TableSpec(
        "cart",
        required=("id", "member_id", "session_id", "product_id", "quantity", *AUDIT),
        references=(("member_id", "members"), ("session_id", "member_sessions"), ("product_id", "products"), *AUDIT_REFERENCES),
        max_length={"member_id": 255},
        types={"id": "bigint", "member_id": "string", "session_id": "bigint", "product_id": "bigint", "quantity": "int", **AUDIT_TYPES},
    ),
)
