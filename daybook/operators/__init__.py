"""Generic DataFrame operators for daily entity snapshots.

They take column names as arguments and know nothing about fuel prices.
"""
