"""DataFrame transformations that implement the reward programme.

`date` is part of every key, so each function handles a single day or a date range. Token amounts
stay exact decimals between steps; use `functions.money.cast_amounts_to_double` for display.
"""
