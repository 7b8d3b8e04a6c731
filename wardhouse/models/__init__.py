"""Models fitted to warehouse data: long-stay risk and expected billing."""
