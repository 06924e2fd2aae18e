"""Business constants shared by every report.

The values below are the retailer's rules, kept in one place so that each
rule exists once.  Reports take a :class:`Policy` so a caller can change a
rule without touching the report code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The natural report time of the exports: they are taken at midnight after
# the last day of activity.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


@dataclass(frozen=True)
class Policy:
    # Goods and services tax included in retail prices.
    tax_rate: float = 1.15
    # Product names containing any of these words are demo, rental,
    # miscellaneous or shipping lines, not stock (matched case-sensitively).
    excluded_name_words: tuple[str, ...] = (
        "Demo", "demo", "DEMO", "rental", "Rental", "RENTAL", "RENTL",
        "misc", "Misc", "MISC", "Shipping",
    )
    # Placeholder product code used for one-off items.
    misc_code: str = "miscitem"
    # Brand used for packaging material, never reordered or transferred.
    packaging_brand: str = "Packaging"
    # Weights of the 0-30, 31-90 and 91-180 day sales bands in the
    # "monthly" average.
    velocity_weights: tuple[float, float, float] = (0.5, 0.3, 0.2)
    # Sales-order stages that mean the line waits on a supplier.
    awaiting_po_pending: str = "Awaiting Supplier (PO Pending)"
    awaiting_existing_po: str = "Awaiting Supplier (Existing PO)"
    backorder_stage: str = "Backorder"
    pending_action_stage: str = "BO - Pending Action"
    approved_status: str = "APPROVED"
    # Days added to a purchase order's arrival date to promise a customer.
    customer_eta_buffer_days: int = 3
    # Branch ids of the satellite and the main store.
    satellite_branch_id: int = 3
    main_branch_id: int = 5
    # Branch ids below this count as stores for availability.
    store_branch_limit: int = 6
    # Sales lines that belong to the satellite store.
    satellite_freight_text: str = "Click & Collect - Northgate"
    satellite_branch_name: str = "Northgate Store"
    # Kit pricing: kits are priced at this share of their components.
    kit_price_factor: float = 0.99
    # Days left counted for a kit component that is not on special.
    kit_no_special_days: int = 1500
    # Overstock: days since last purchase assumed when there was none.
    no_purchase_days: int = 180
    # Special days value that forces a product into the overstock report.
    forced_overstock_days: int = 999
    # Clearance tiers: shares of the headroom between RRP and landed cost,
    # and the margin kept on cost for the last tier.
    clearance_shares: tuple[float, float] = (0.66, 0.33)
    clearance_cost_uplift: float = 1.02
    # Rival shops on the comparison site, in report column order.
    shops: tuple[str, ...] = ("Pixelmart", "Lensway", "Shutterbox", "Focal Depot", "Camzone")
    own_shop: str = "Pixelmart"
    # A shop listing ends at its first page whose table has fewer columns.
    listing_min_columns: int = 5
    # Stock messages for the web site.
    in_stock_message: str = "In stock with Supplier"
    enquire_message: str = "Please contact us to enquire"
    # First purchase-order number of the reorder plan.
    first_po_number: int = 100000
    # Listing backlog confirmation text.
    confirm_text: str = "Please confirm"
    # Supplier feeds and the way each one states stock.
    numeric_quantity_feeds: tuple[int, ...] = (0, 3, 4)
    plus_quantity_feeds: tuple[int, ...] = (1, 5)
    word_quantity_feeds: tuple[int, ...] = (2,)
    available_word: str = "AVAILABLE"
    # Relative standard deviation allowed for approximate distinct counts.
    approx_rsd: float = 0.02
    satellite_keep_share: float = 0.25
    satellite_keep_bias: float = 0.1

    @property
    def waiting_stages(self) -> tuple[str, str, str]:
        return (self.awaiting_po_pending, self.awaiting_existing_po, self.backorder_stage)

    @property
    def awaiting_stages(self) -> tuple[str, str]:
        return (self.awaiting_po_pending, self.awaiting_existing_po)


DEFAULT_POLICY = Policy()
