"""End-to-end load orchestration: stage ordering, crash recovery and idempotency checks."""
