"""Text corpus preprocessing for LLM training. The rest of stakemap does not depend on it."""
