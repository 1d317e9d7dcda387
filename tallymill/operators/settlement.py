"""Convert weekly totals into payment instructions and batch them into network transactions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from tallymill.functions.ledger import APP_ID_COL, all_not_null
from tallymill.functions.money import round_to_cents, zero_if_null
from tallymill.operators.ordering import with_row_number
from tallymill.policy import DEFAULT_POLICY, Policy

NATIVE_ASSET = "native"


@dataclass(frozen=True)
class PayerAccount:
    """The wallet that pays the rewards, and the sequence number of its latest transaction.

    `address` is its payment network address, and can be omitted if `wallet` is already that address.
    """

    wallet: str
    sequence: int
    address: str | None = None


def payment_instructions(totals: DataFrame, deductions: DataFrame) -> DataFrame:
    """Build one payment per app to its `wallet`: the total rounded to cents, minus deductions.

    Payments with no wallet or a non-positive amount are kept, with `payable` set to false.
    """
    deduction_totals = deductions.groupBy(APP_ID_COL).agg(
        F.sum("amount").alias("withheld")
    )
    gross = round_to_cents("total_payout")
    deduction = zero_if_null("withheld")
    return totals.join(deduction_totals, APP_ID_COL, "left").select(
        APP_ID_COL,
        col("wallet").alias("destination"),
        gross.alias("gross"),
        deduction.alias("deduction"),
        (gross - deduction).alias("amount"),
        lit(NATIVE_ASSET).alias("asset"),
        ((gross > deduction) & all_not_null("wallet")).alias("payable"),
    )


def payment_batches(
    instructions: DataFrame, account: PayerAccount, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Batch payable instructions, ordered by app ID, into transactions of at most `batch_size`.

    Each row is one transaction with its `operations`, its fee and the account's next sequence
    number. Transactions don't expire and have no memo.
    """
    numbered_df = with_row_number(
        instructions.filter("payable"), "position", [APP_ID_COL]
    )
    row_index = col("position") - 1
    op_index = (row_index % policy.batch_size).cast("int").alias("op_index")
    operation = struct(op_index, APP_ID_COL, "destination", "amount", "asset")
    batches = numbered_df.groupBy(
        floor(row_index / policy.batch_size).alias("batch")
    ).agg(sort_array(collect_list(operation)).alias("operations"))
    return batches.select(
        "batch",
        lit(account.wallet).alias("source"),
        (col("batch") + account.sequence + 1).alias("sequence"),
        (size("operations").cast("long") * policy.fee_per_payment).alias("fee"),
        lit(0).cast("long").alias("min_time"),
        lit(0).cast("long").alias("max_time"),
        lit(None).cast("string").alias("memo"),
        "operations",
    )


def explode_payment_batches(batches: DataFrame) -> DataFrame:
    """Explode `batches` into one row per payment, repeating the transaction-level columns."""
    transaction_cols = [
        column for column in batches.columns if column not in ("batch", "operations")
    ]
    return batches.select("batch", inline("operations"), *transaction_cols)
