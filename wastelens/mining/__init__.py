"""Data mining: fuzzy name matching, hotspot detection, product associations and topics in notes."""
