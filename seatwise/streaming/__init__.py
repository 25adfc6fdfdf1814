"""Incrementally update tables as departures, roster edits, workbooks or stage lists arrive.

Corrections can arrive days late and must still be applied, so no watermark is used. Because the state never expires,
it is stored in partitioned Parquet tables instead of executor memory. Each micro-batch reads only the partitions
containing its keys and appends only its changes.
"""
