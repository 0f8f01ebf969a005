"""Writers: catalog and path table maintenance, CSV files and ZIP archives."""
