"""Reading source tables and writing the layered lake."""
