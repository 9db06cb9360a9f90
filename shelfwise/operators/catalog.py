"""Catalog dimensions: which brand a listing, product or item family belongs to.

The brand of a product is every terminal row of the brand hierarchy whose
parent is the product's partner.  Lookups can multiply facts on purpose: a
listing with two price rows counts its sales twice in the scorecard.  To keep
that multiplicity without multiplying fact rows, the joins below collapse it
into a ``weight`` per (key, brand) pair; fact sums are multiplied by it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.brands import canonical_brand
from shelfwise.sources.tables import Sources


def terminal_brands(src: Sources) -> DataFrame:
    """Terminal brand rows: ``partner_id`` (the catalog brand id), ``brand_code_id``, ``brand_name``."""
    return (
        src.codes("brand_level")
        .where(F.col("is_terminal_level") == F.lit(True))
        .select(
            F.col("parent_id").alias("partner_id"),
            F.col("code_id").alias("brand_code_id"),
            F.col("code_name").alias("brand_name"),
        )
    )


def canonical_brand_names(src: Sources, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Each distinct terminal brand name with the family it collapses to."""
    names = terminal_brands(src).where(F.col("brand_name").isNotNull()).select("brand_name").distinct()
    return names.select(
        F.col("brand_name").alias("catalog_brand"),
        canonical_brand(F.col("brand_name"), rules).alias("canonical_brand"),
    )


def product_brands(src: Sources, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per product and terminal brand row (NULL brand when none)."""
    products = src.products.select(
        F.col("id").alias("product_id"), "master_id", "partner_id"
    )
    return products.join(terminal_brands(src), "partner_id", "left").select(
        "product_id",
        "master_id",
        "partner_id",
        "brand_code_id",
        "brand_name",
        canonical_brand(F.col("brand_name"), rules).alias("catalog_brand"),
    )


def listing_brands(src: Sources, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Every listing, active or not, with its canonical brand; multiplicity kept.

    One row per listings row, times its price rows (one if none), times the
    brand rows of its product.
    """
    listings = src.listings.select(F.col("id").alias("l_id"), "listing_id", "product_id")
    prices = src.listing_prices.select("l_id")
    brands = product_brands(src, rules).select("product_id", "catalog_brand")
    return (
        listings.join(prices, "l_id", "left")
        .join(brands, "product_id", "left")
        .select("listing_id", "catalog_brand")
    )


def listing_brand_weights(src: Sources, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``(listing_id, catalog_brand, weight)``: how often a sale of the listing counts for the brand.

    Same multiplicity as ``listing_brands`` but one row per pair, so joining
    sales to it never fans out fact rows.  Price rows are first counted per
    listing row, which keeps the intermediate join at catalog size.
    """
    listings = src.listings.select(F.col("id").alias("l_id"), "listing_id", "product_id")
    price_rows = src.listing_prices.groupBy("l_id").agg(F.count(F.lit(1)).alias("price_rows"))
    brands = product_brands(src, rules).select("product_id", "catalog_brand")
    return (
        listings.join(price_rows, "l_id", "left")
        .join(brands, "product_id", "left")
        .groupBy("listing_id", "catalog_brand")
        .agg(F.sum(F.coalesce(F.col("price_rows"), F.lit(1))).alias("weight"))
    )


def distinct_listing_brands(src: Sources, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``(listing_id, catalog_brand)``: each brand of a listing once, NULL if a product has none.

    For figures that count a sale once per brand, however many catalog rows lead to it.
    """
    brands = product_brands(src, rules).select("product_id", "catalog_brand")
    return src.listings.select("listing_id", "product_id").join(brands, "product_id", "left").select("listing_id", "catalog_brand").distinct()


def listing_items(src: Sources) -> DataFrame:
    """``(listing_id, master_id)``: each item family of a listing's products once."""
    products = src.products.select(F.col("id").alias("product_id"), "master_id")
    return src.listings.select("listing_id", "product_id").join(products, "product_id").select("listing_id", "master_id").distinct()


def master_brand_weights(src: Sources, rules: Sequence[tuple[str, str]], keep_unbranded: bool = True) -> DataFrame:
    """``(master_id, catalog_brand, weight)`` over every product of an item family.

    With ``keep_unbranded`` a product without a terminal brand row gives a NULL
    brand (left-join semantics); otherwise such products drop (inner join).
    """
    pb = product_brands(src, rules)
    if not keep_unbranded:
        pb = pb.where(F.col("brand_code_id").isNotNull())
    return pb.groupBy("master_id", "catalog_brand").agg(F.count(F.lit(1)).alias("weight"))


def listing_owners(src: Sources) -> DataFrame:
    """The distinct account owners of each listing and country: a director, a manager or both."""
    products = src.products.select(F.col("id").alias("product_id"), "partner_id")
    owners = src.brand_assignments.select(
        F.col("vendor_id").alias("brand_code_id"), "country_code", "director_of_ecommerce", "ecommerce_manager"
    ).where("director_of_ecommerce is not null or ecommerce_manager is not null")
    return (
        src.listings.select("listing_id", "product_id")
        .join(products, "product_id")
        .join(terminal_brands(src), "partner_id")
        .join(owners.distinct(), "brand_code_id")
        .select("listing_id", "country_code", "director_of_ecommerce", "ecommerce_manager")
        .distinct()
    )


def active_listing_catalog(src: Sources, label: str) -> DataFrame:
    """The 15-column dimension of active, priced listings with a known seller.

    One row per price row of an active listing whose seller code exists, times
    the terminal brand rows of its product, times the account-owner rows of
    that brand in the marketplace's country.  The display label is ``label``
    for marketplace 1, else ``label``, a space and the country.
    """
    lp = src.listing_prices
    listings = src.listings.where(F.col("listing_is_active") == F.lit(True)).select(
        F.col("id").alias("l_id"), "listing_id", "product_id", "listing_mp_page_id", "listing_mp_primary_id"
    )
    marketplaces = src.codes("catalog_marketplace").select(
        F.col("code_id").alias("marketplace_id"),
        F.col("code_id").alias("mp_id"),
        F.col("country_code"),
        F.col("parent_id").alias("group_id"),
    )
    groups = src.code_names("marketplace_group", "group_id", "marketplace")
    sellers = src.code_names("seller", "seller_id", "account_id")
    products = src.products.select(
        F.col("id").alias("product_id"),
        F.col("master_id").alias("master_product_id"),
        F.col("name").alias("product_name"),
        F.col("partner_id").alias("product_partner_id"),
    )
    brands = terminal_brands(src).select(
        F.col("partner_id").alias("catalog_brand_id"), "brand_code_id", F.col("brand_name").alias("catalog_brand")
    )
    owners = src.brand_assignments.select(
        F.col("vendor_id").alias("owner_brand_code_id"),
        F.col("country_code").alias("owner_country"),
        "ecommerce_manager",
        "ecommerce_manager_email",
        "director_of_ecommerce",
        "director_of_ecommerce_email",
    )
    rows = (
        lp.join(listings, "l_id", "inner")
        .join(marketplaces, "marketplace_id", "left")
        .join(groups, "group_id", "left")
        .join(sellers, "seller_id", "inner")
        .join(products, "product_id", "left")
        .join(brands, F.col("product_partner_id") == F.col("catalog_brand_id"), "left")
        .join(
            owners,
            (F.col("brand_code_id") == F.col("owner_brand_code_id"))
            & (F.col("country_code") == F.col("owner_country")),
            "left",
        )
    )
    display = F.when(F.col("mp_id") == F.lit(1), F.lit(label)).otherwise(
        F.concat(F.lit(label + " "), F.col("country_code"))
    )
    return rows.select(
        "catalog_brand_id",
        "catalog_brand",
        "master_product_id",
        "product_name",
        "listing_id",
        "listing_mp_page_id",
        display.alias("catalog_marketplace_name"),
        "account_id",
        "marketplace",
        "country_code",
        "listing_mp_primary_id",
        "ecommerce_manager",
        "ecommerce_manager_email",
        "director_of_ecommerce",
        "director_of_ecommerce_email",
    )
