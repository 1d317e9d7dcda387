"""Derive the app, transaction type and user of raw payments from memos and the wallet registry."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tallymill.functions.ledger import (
    APP_ID_COL,
    DISBURSEMENT_TYPES,
    APP_NAME_COL,
    SPENDING_TYPES,
    all_not_null,
    has_type,
    parse_memo_app_id,
)
from tallymill.operators.skew import SKEW_SAMPLE_FRACTION, spread_join
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.sources import schemas
from tallymill.sources.scratch import Scratch

UNATTRIBUTED = "other"
OWNER_COLUMNS = {"source": "app_wallet_sender", "destination": "app_wallet_recipient"}


def classify(
    payments: DataFrame,
    registry: DataFrame,
    scratch: Scratch,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Convert `payments` to ledger rows, recomputing every transaction type except `create`.

    A wallet registered to several apps belongs to the lowest app ID. A payment is attributed to
    the app in its memo, falling back to the owner of its source, then of its destination.
    """
    # Materialize the lookup tables so the broadcast decision uses their actual sizes.
    registered_wallets = registry.filter(all_not_null(APP_ID_COL))
    wallet_owners = scratch.save(
        registered_wallets.groupBy("wallet").agg(F.min(APP_ID_COL).alias(APP_ID_COL))
    )
    app_names = scratch.save(
        registered_wallets.groupBy(APP_ID_COL).agg(
            F.max(APP_NAME_COL).alias(APP_NAME_COL)
        )
    )

    join_lookup = partial(
        spread_join, how="left", spread_by="tx_hash", sample=SKEW_SAMPLE_FRACTION
    )
    df = payments.drop(APP_ID_COL, APP_NAME_COL, *OWNER_COLUMNS.values())
    for wallet_col, owner_col in OWNER_COLUMNS.items():
        df = join_lookup(
            df,
            wallet_owners.toDF(wallet_col, owner_col),
            wallet_col,
            keys_from=payments,
        )
    is_from_app, is_to_app = (
        isnotnull(owner_col) for owner_col in OWNER_COLUMNS.values()
    )
    involves_treasury = lit(policy.treasury_wallet).isin(
        col("source"), col("destination")
    )
    tx_type = (
        when(has_type("create"), "create")
        .when(
            ~all_not_null(*OWNER_COLUMNS)
            | involves_treasury
            | (is_from_app & is_to_app),
            "other",
        )
        .when(is_from_app, "earn")
        .when(is_to_app, "spend")
        .otherwise("p2p")
    )
    app_id = coalesce(parse_memo_app_id(), *OWNER_COLUMNS.values(), lit(UNATTRIBUTED))
    classified_df = df.withColumns({"tx_type": tx_type, APP_ID_COL: app_id})
    user_wallet = when(has_type(*DISBURSEMENT_TYPES), col("destination")).when(
        has_type(*SPENDING_TYPES), col("source")
    )
    return (
        join_lookup(classified_df, app_names, APP_ID_COL)
        .withColumns(
            {
                APP_NAME_COL: coalesce(APP_NAME_COL, lit(UNATTRIBUTED)),
                "user_wallet_id": user_wallet,
            }
        )
        .select(schemas.TRANSFERS.names)
    )
