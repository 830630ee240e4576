"""Jobs that write their results to a data lake. Each can be interrupted at any point and safely rerun."""
