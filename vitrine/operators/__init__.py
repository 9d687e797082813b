"""Catalogue operators: each maps DataFrames to a lazy DataFrame."""

from importlib import resources
from string import Template

# Reference queries other reference queries use as derived tables.
_SHARED = ("product_cards", "product_cards_corrected", "category_scope_members",
           "promotion_products", "category_breadcrumbs")


def reference_sql(name: str, package: str | None = None, **params) -> str:
    """Plain join-then-group SQL stating what the operator ``name`` returns.

    The text is written independently of the DataFrame plan, over the
    catalogue tables registered as views under their own names, so it can
    check the plan in a second engine. Without ``params`` the raw
    ``string.Template`` is returned; with them, every ``$parameter`` (a SQL
    expression such as ``TIMESTAMP '2026-07-01 00:00:00'``) and every shared
    derived table (``$product_cards``...) is filled in. ``package`` names the
    package holding the text (default: this one).
    """
    text = resources.files(package or __package__).joinpath(f"{name}.sql").read_text()
    if not params:
        return text
    shared = {n: "(\n" + reference_sql(n, **params) + "\n)" for n in _SHARED
              if f"${n}" in text}
    return Template(text).substitute({k: str(v) for k, v in params.items()}, **shared)
