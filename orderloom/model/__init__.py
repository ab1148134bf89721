"""The order model: cleaned dimensions, line items, and a master table with one row per order."""

from orderloom.model.order_model import OrderModel

__all__ = ["OrderModel"]
