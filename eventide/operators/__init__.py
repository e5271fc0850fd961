"""DataFrame -> DataFrame building blocks over decoded events."""
