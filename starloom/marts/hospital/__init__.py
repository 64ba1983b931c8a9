"""Hospital data mart: patient flow, vital signs and 30-day readmission risk."""
