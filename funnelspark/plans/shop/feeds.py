"""Change feeds for the shop's orders, customers and products."""

from funnelspark.operators.changes import ChangeFeed
from funnelspark.sources.raw import Sources

ORDER_COLUMNS = ("customer_id", "order_date", "status", "total_amount", "updated_at")
CUSTOMER_COLUMNS = ("full_name", "email", "city", "created_at", "updated_at")
PRODUCT_COLUMNS = ("product_name", "price", "category_id", "created_at", "updated_at")


def order_feed(sources: Sources) -> ChangeFeed:
    """Read the order change feed. Orders are never deleted."""
    return ChangeFeed(sources.read("shop_orders"), "order_id")


def customer_feed(sources: Sources) -> ChangeFeed:
    """Read the customer change feed, which contains inserts, updates and deletes."""
    return ChangeFeed(sources.read("shop_customers"), "customer_id")


def product_feed(sources: Sources) -> ChangeFeed:
    """Read the product change feed. Products are never deleted."""
    return ChangeFeed(sources.read("shop_products"), "product_id")
