"""Employee attrition mart: attrition rates, drivers and risk scoring."""
