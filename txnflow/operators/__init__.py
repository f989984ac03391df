"""DataFrame -> DataFrame operators over typed transfers and fact rows.

They work on batch and streaming input alike where Spark allows, change no
session setting and collect no data rows.
"""
