"""Product jobs: link listings to the vendor's SKUs and resolve product hierarchies.

Listings (``asin``), barcodes (``eanupc``) and SKUs (``material``) are linked
many-to-many.  SKUs compare after trimming and removing leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_dotted_date
from marketlens.functions.text import sku_key, whole_number
from marketlens.operators.cleaning import UNASSIGNED_LABELS, owner_label
from marketlens.operators.graph import connected_components
from marketlens.operators.joins import latest_per_key
from marketlens.operators.sets import apply_overrides
from marketlens.sources.io import load_table

LEVELS = range(1, 7)
HIERARCHY_CODES = [f"prodh{i}" for i in LEVELS]
HIERARCHY_COLS = [c for i in LEVELS for c in (f"prodh{i}", f"prodh{i}_description")]
EXCLUDED_OWNERS = ("not applicable",)


def sku_barcodes(material_barcodes: DataFrame) -> DataFrame:
    """Distinct ``(material, eanupc)`` of barcode rows that have a barcode."""
    return (material_barcodes.filter(F.col("eanupc").isNotNull())
            .select(sku_key("material").alias("material"), "eanupc").distinct())


def build_crosswalk(listing_barcodes: DataFrame, catalog: DataFrame, material_barcodes: DataFrame) -> DataFrame:
    """Listing-to-SKU links by tracker barcode, catalog model number and shared barcodes."""
    mb = sku_barcodes(material_barcodes)
    # (a) tracker barcodes, with every SKU of that barcode or none.
    tracked = (listing_barcodes.select("asin", whole_number("eanupc").alias("eanupc"))
               .filter(F.col("eanupc").isNotNull()).distinct())
    route_a = tracked.join(mb, "eanupc", "left").select("asin", "eanupc", "material")
    models = (catalog.select("asin", sku_key("model_number").alias("_sku"),
                             whole_number("model_number").alias("_num"))
              .filter(F.col("_sku").isNotNull() & (F.col("_sku") != "")).distinct())
    # (b) model number equal to a SKU: that SKU's barcodes.
    route_b = models.join(mb, models["_sku"] == mb["material"]).select("asin", "eanupc", "material")
    # (c) model number equal to a barcode: that barcode's SKUs.
    route_c = models.join(mb, models["_num"] == mb["eanupc"]).select("asin", "eanupc", "material")
    # (d) every SKU sharing a barcode found by (b) or (c).
    pairs = route_b.unionByName(route_c).select("asin", "eanupc").distinct()
    route_d = pairs.join(mb, "eanupc").select("asin", "eanupc", "material")
    return route_a.unionByName(route_b).unionByName(route_c).unionByName(route_d).distinct()


def listing_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    """Listing-to-SKU link table."""
    return build_crosswalk(load_table(spark, base, "listing_barcodes"), load_table(spark, base, "product_catalog"),
                           load_table(spark, base, "material_barcodes"))


def _master_versions(master: DataFrame) -> DataFrame:
    return master.select(
        sku_key("material").alias("material"), *HIERARCHY_COLS, "size", "zrptbown_txt",
        parse_dotted_date("changedon").alias("_changed"), parse_dotted_date("createdon").alias("_created"))


def _has_owner(c: str = "zrptbown_txt"):
    owner = F.trim(F.col(c))
    return owner.isNotNull() & (owner != "") & ~F.lower(owner).isin(*EXCLUDED_OWNERS)


def resolve_listing_hierarchy(crosswalk: DataFrame, master: DataFrame, manual: DataFrame | None = None) -> DataFrame:
    """One hierarchy and owner per listing, from its most recently changed linked SKU version.

    ``manual`` rows (hand-kept hierarchies keyed by ``asin``) replace the derived
    row of their listing; listings without a level-3 code are left out of them
    too.
    """
    links = crosswalk.filter(F.col("material").isNotNull()).select("asin", "material").distinct()
    versions = _master_versions(master).filter(_has_owner())
    candidates = links.join(versions, "material")
    order = ["_changed", "_created", *HIERARCHY_CODES]
    carry = HIERARCHY_COLS + ["zrptbown_txt", "size"]
    best = latest_per_key(candidates, ["asin"], order, carry).filter(F.col("prodh3").isNotNull())
    derived = best.select(
        "asin", *HIERARCHY_COLS, owner_label("zrptbown_txt").alias("brand_partner"),
        F.trim("size").try_cast("double").try_cast("int").alias("size"))
    if manual is None:
        return derived
    hand = latest_per_key(manual.filter(F.col("prodh3").isNotNull()), ["asin"], HIERARCHY_CODES,
                          HIERARCHY_COLS + ["brand_partner", "size"])
    hand = hand.select("asin", *HIERARCHY_COLS, owner_label("brand_partner").alias("brand_partner"),
                       F.col("size").try_cast("int").alias("size"))
    return apply_overrides(derived, hand, "asin")


def listing_hierarchy_of(listing_barcodes: DataFrame, catalog: DataFrame, material_barcodes: DataFrame,
                         master: DataFrame) -> DataFrame:
    return resolve_listing_hierarchy(build_crosswalk(listing_barcodes, catalog, material_barcodes), master)


def listing_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Product hierarchy per listing."""
    return listing_hierarchy_of(load_table(spark, base, "listing_barcodes"), load_table(spark, base, "product_catalog"),
                                load_table(spark, base, "material_barcodes"), load_table(spark, base, "material_master"))


def build_barcode_dimension(material_barcodes: DataFrame, master: DataFrame,
                            manual: DataFrame | None = None, with_size: bool = False) -> DataFrame:
    """One SKU and coarse hierarchy per barcode, for sales that carry only a barcode.

    ``with_size`` adds ``size``, the SKU's bottle size in ml.

    ``manual`` rows (keyed by ``eanupc``, same columns) replace derived rows of
    their barcode.
    """
    versions = _master_versions(master)
    latest = latest_per_key(versions, ["material"], ["_changed", "_created", *HIERARCHY_CODES],
                            HIERARCHY_COLS + ["zrptbown_txt", "size"])
    kept = latest.filter(F.col("prodh3").isNotNull() & F.trim("zrptbown_txt").isNotNull()
                         & (F.trim("zrptbown_txt") != ""))
    linked = sku_barcodes(material_barcodes).join(kept, "material")
    coarse = [c for i in range(1, 5) for c in (f"prodh{i}", f"prodh{i}_description")]
    linked = linked.withColumn("_sku_num", F.col("material").try_cast("decimal(38,0)"))
    best = latest_per_key(linked, ["eanupc"], ["_sku_num", "material"], coarse + ["zrptbown_txt", "size"])
    owner = owner_label("zrptbown_txt")
    derived = best.select("eanupc", "material", *coarse,
                          F.when(owner == "THIRD PARTY", "THIRD-PARTY").otherwise(owner).alias("brand_partner"),
                          *[F.trim("size").try_cast("double").try_cast("int").alias("size")] * with_size)
    if manual is None:
        return derived
    hand = latest_per_key(manual, ["eanupc"], ["material", *coarse], [*coarse, "brand_partner", *["size"] * with_size])
    return apply_overrides(derived, hand.select(*derived.columns), "eanupc")


def barcode_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Barcode-to-hierarchy dimension."""
    return build_barcode_dimension(load_table(spark, base, "material_barcodes"),
                                   load_table(spark, base, "material_master"))


def label_hierarchy(master: DataFrame) -> DataFrame:
    """Every SKU version with missing descriptions and owners filled by report labels."""
    owner = owner_label("zrptbown_txt")
    rows = master.filter(owner.isNull() | (owner != "DELETED"))
    descs = [f"prodh{i}_description" for i in LEVELS]
    return rows.select(
        sku_key("material").alias("material"), "changedon",
        *[F.coalesce(F.col(c), F.lit(UNASSIGNED_LABELS[c])).alias(c) for c in descs],
        F.when(F.coalesce(owner, F.lit("")) == "", "UNASSIGNED").otherwise(owner).alias("brand_partner"))


def hierarchy_labels(spark: SparkSession, base: str) -> DataFrame:
    """SKU versions with report labels for missing values."""
    return label_hierarchy(load_table(spark, base, "material_master"))


def crosswalk_graph(listing_barcodes: DataFrame, catalog: DataFrame, material_barcodes: DataFrame):
    """Nodes and undirected edges between listings (``A:``), barcodes (``B:``) and SKUs (``S:``)."""
    def a(c):
        return F.concat(F.lit("A:"), F.col(c))

    def b(c):
        return F.concat(F.lit("B:"), F.col(c).cast("string"))

    def s(c):
        return F.concat(F.lit("S:"), F.col(c))

    lb = listing_barcodes.select("asin", whole_number("eanupc").alias("_bar"))
    mb = material_barcodes.select(sku_key("material").alias("_sku"), "ean", "eanupc")
    cat = catalog.select("asin", sku_key("model_number").alias("_sku"), whole_number("model_number").alias("_num"))
    skus = mb.select("_sku").distinct()
    edges = (lb.filter(F.col("_bar").isNotNull()).select(a("asin").alias("src"), b("_bar").alias("dst"))
             .unionByName(mb.filter(F.col("ean").isNotNull()).select(s("_sku").alias("src"), b("ean").alias("dst")))
             .unionByName(mb.filter(F.col("eanupc").isNotNull())
                          .select(s("_sku").alias("src"), b("eanupc").alias("dst")))
             .unionByName(cat.join(skus, "_sku").select(a("asin").alias("src"), s("_sku").alias("dst")))
             .unionByName(cat.filter(F.col("_num").isNotNull()).select(a("asin").alias("src"),
                                                                      b("_num").alias("dst"))))
    listings = (catalog.select(a("asin").alias("node")).unionByName(listing_barcodes.select(a("asin").alias("node"))))
    nodes = listings.unionByName(edges.select(F.col("src").alias("node"))).unionByName(
        edges.select(F.col("dst").alias("node")))
    return nodes, edges


def crosswalk_families(listing_barcodes: DataFrame, catalog: DataFrame, material_barcodes: DataFrame) -> DataFrame:
    """Each listing, barcode and SKU labelled with its connected family's smallest node."""
    nodes, edges = crosswalk_graph(listing_barcodes, catalog, material_barcodes)
    return connected_components(nodes, edges)


def crosswalk_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected families of listings, barcodes and SKUs."""
    return crosswalk_families(load_table(spark, base, "listing_barcodes"), load_table(spark, base, "product_catalog"),
                              load_table(spark, base, "material_barcodes"))
