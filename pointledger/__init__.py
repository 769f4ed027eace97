"""Spark pipeline that turns loyalty and purchase workbooks into a published hourly summary."""

__version__ = "0.1.0"
