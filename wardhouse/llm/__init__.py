"""Text corpus and embedding preprocessing for LLM training. No other package in the library depends on this one."""
