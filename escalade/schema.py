"""Column layouts of the escalation exports and of the report built from them."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# The 48 columns of an escalation export row, in export order.
ESCALATION_COLUMNS = (
    "SR_Num", "Service_Ticket", "Summary", "SR_Details", "Account", "Child_Account",
    "Region", "Originating_Group", "Destination_Group", "Closed", "Days_Open", "Product",
    "Release", "Area", "SubArea", "Priority", "Severity", "Severity_Impacting",
    "SR_Complexity", "Customer_Priority", "Resource_1", "Manager_Work_Assignment",
    "Manager_Work_Assignment_Comments", "Group_Name", "SR_Type", "Substatus", "Resolution",
    "P1_P2_Resolution", "SAM_Approved", "SAM_Approved_Date", "Description",
    "Last_Activity_Date", "Last_UpdatedBy", "Owner_First_Name", "Owner_Last_Name",
    "Activity_Type", "Targeted_Fix", "Issue_Category", "Comments", "Current_Status",
    "Closed_By", "Customer_Closed_Date", "Customer_Closed_By", "Strategic_Account",
    "Status", "SR_Created_Date", "Date_Time_of_Escalation", "source_path",
)

# An export row as text columns, for reading a day that has no files.
ESCALATION_SCHEMA = StructType([StructField(c, StringType(), True) for c in ESCALATION_COLUMNS])

# Export time columns the report cleans to uniform yyyy-MM-dd HH:mm:ss text.
CLEANED_TIME_COLUMNS = (
    "Closed", "SAM_Approved_Date", "Last_Activity_Date", "Customer_Closed_Date",
    "SR_Created_Date", "Date_Time_of_Escalation",
)

# Note fields attached to the report, with the default that replaces NULL.
NOTE_DEFAULTS = {
    "Functional_Area": "",
    "Root_Cause": "",
    "Owner": "",
    "Dev_Team_Info": "NA",
    "Support_Team_Info": "NA",
}

# The 53 report columns, in report order.
REPORT_COLUMNS = (
    "SR_Num", "Service_Ticket", "Summary", "SR_Details", "Account", "Child_Account",
    "Region", "Originating_Group", "Destination_Group", "Closed", "Days_Open", "Product",
    "Release", "Area", "SubArea", "Priority", "Severity", "Severity_Impacting",
    "SR_Complexity", "Customer_Priority", "Resource_1", "Manager_Work_Assignment",
    "Manager_Work_Assignment_Comments", "Group_Name", "SR_Type", "Substatus", "Resolution",
    "P1_P2_Resolution", "SAM_Approved", "SAM_Approved_Date", "Description",
    "Last_Activity_Date", "Last_UpdatedBy", "Owner_First_Name", "Owner_Last_Name",
    "Activity_Type", "Targeted_Fix", "Issue_Category", "Comments", "Current_Status",
    "Closed_By", "Customer_Closed_Date", "Customer_Closed_By", "Strategic_Account",
    "Status", "Functional_Area", "Root_Cause", "Owner", "Dev_Team_Info",
    "Support_Team_Info", "Updated_Datetime", "SR_Created_Date", "Date_Time_of_Escalation",
)

NOTE_COLUMNS = ("_id", "SR_Num", "Functional_Area", "Root_Cause", "Owner",
                "Dev_Team_Info", "Support_Team_Info", "Last_Modified")
