"""Sales attribution, target planning and master-data audits for companies that sell through wholesalers."""

__version__ = "0.1.0"
