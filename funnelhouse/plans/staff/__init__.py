"""Reports on consultant meetings and sales team activity."""
