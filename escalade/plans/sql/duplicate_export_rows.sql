WITH d AS (SELECT regexp_extract(source_path, '/support\.escalation_report/(\d{8})/', 1) AS export_day, * FROM escalations), g AS (SELECT export_day, count(*) AS n FROM d GROUP BY ALL) SELECT export_day, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS repeated FROM (SELECT export_day, SR_Num, Service_Ticket, Summary, SR_Details, Account, Child_Account, Region, Originating_Group, Destination_Group, Closed, Days_Open, Product, Release, Area, SubArea, Priority, Severity, Severity_Impacting, SR_Complexity, Customer_Priority, Resource_1, Manager_Work_Assignment, Manager_Work_Assignment_Comments, Group_Name, SR_Type, Substatus, Resolution, P1_P2_Resolution, SAM_Approved, SAM_Approved_Date, Description, Last_Activity_Date, Last_UpdatedBy, Owner_First_Name, Owner_Last_Name, Activity_Type, Targeted_Fix, Issue_Category, Comments, Current_Status, Closed_By, Customer_Closed_Date, Customer_Closed_By, Strategic_Account, Status, SR_Created_Date, Date_Time_of_Escalation, source_path, count(*) AS n FROM d GROUP BY export_day, SR_Num, Service_Ticket, Summary, SR_Details, Account, Child_Account, Region, Originating_Group, Destination_Group, Closed, Days_Open, Product, Release, Area, SubArea, Priority, Severity, Severity_Impacting, SR_Complexity, Customer_Priority, Resource_1, Manager_Work_Assignment, Manager_Work_Assignment_Comments, Group_Name, SR_Type, Substatus, Resolution, P1_P2_Resolution, SAM_Approved, SAM_Approved_Date, Description, Last_Activity_Date, Last_UpdatedBy, Owner_First_Name, Owner_Last_Name, Activity_Type, Targeted_Fix, Issue_Category, Comments, Current_Status, Closed_By, Customer_Closed_Date, Customer_Closed_By, Strategic_Account, Status, SR_Created_Date, Date_Time_of_Escalation, source_path) GROUP BY export_day
